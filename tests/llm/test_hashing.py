from itertools import accumulate, chain

from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.hashing import HashedWords
from riskloom.llm.shingles import Similarity
from tests.llm.test_jaccard_join import get_shingles

TEXT_FRAGMENTS = (
    "a",
    "A",
    "b",
    "\x00",
    "\x08",
    "\x0e",
    "\x1f",
    "é",
    "\u00a0",
    "abcdefg",
    " ",
    " ",
    "\t",
    "\n",
    "\x0b",
    "\r",
)
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words_per_text = [text.encode().split() for text in texts]
    words = list(chain.from_iterable(words_per_text))
    hashed = HashedWords.of([text.encode() for text in texts])
    assert hashed.offsets.tolist() == [0, *accumulate(map(len, words_per_text))]
    assert hashed.lengths.tolist() == list(map(len, words))
    assert (
        len(set(zip(words, hashed.hashes, strict=True)))
        == len(set(words))
        == len(set(hashed.hashes))
    )


def test_hash_depends_on_every_byte_and_word_length():
    words = [bytes(length) for length in range(1, 40)]
    replacements = (b"\x01", b"\x80")
    words += [
        word[:i] + byte + word[i + 1 :]
        for word in words
        for i in range(len(word))
        for byte in replacements
    ]
    assert len(set(HashedWords.of([b" ".join(words)]).hashes)) == len(words)


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, shingle_size):
    actual = list(
        map(
            set,
            Similarity(shingle_size).shingle_sets([text.encode() for text in texts]),
        )
    )
    expected = [get_shingles(text, shingle_size) for text in texts]
    assert [len(left & right) for left in actual for right in actual] == [
        len(left & right) for left in expected for right in expected
    ]
