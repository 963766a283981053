WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS split(piece)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM pieces, range(1, 6) AS sizes(size), unnest(range(1, len(words) - size + 2)) AS starts(start)
    GROUP BY ALL
    HAVING f >= 100
), absorbed AS (
    SELECT lang, words[start:start + size - 1] AS words, max(f) AS longer
    FROM counts, unnest(range(2, len(words))) AS sizes(size), unnest(range(1, len(words) - size + 2)) AS starts(start)
    GROUP BY ALL
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS cut
    FROM counts LEFT JOIN absorbed USING (lang, words)
    WHERE longer IS NULL OR 100 * longer < 100 * f
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, first.f AS l, rest.f AS r, n,
        (1000 * a::HUGEINT * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN counts AS first ON first.lang = cuts.lang AND first.words = cuts.words[:cut]
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
