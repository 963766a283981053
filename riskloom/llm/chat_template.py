"""Chat template. Each turn is formatted as `<s>role\\ntext</s>`, with escaping to prevent marker injection."""

import re

TURN_START, TURN_END = "<s>", "</s>"

# Escaping doubles each backslash and inserts one inside each control string: this template's markers, and the
# instruction markers that a fine-tuned model may follow. Newlines in a role must also be escaped.
_ESCAPE_PATTERN = re.compile(r"\\|<(?=/?s>)|\[(?=/?INST])")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(
    rf"{TURN_START}((?:[^\\\n]|\\.)*+)\n(.*?){TURN_END}", re.DOTALL
)


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def format_header(role: str) -> str:
    """Return the escaped role line that goes between a turn's start marker and its text."""
    return escape(role).replace("\n", "\\\n") + "\n"


def parse_conversation(conversation: str) -> list[dict[str, str]]:
    """Parse a formatted conversation into the `role` and `text` of each turn."""
    return [
        {"role": unescape(role), "text": unescape(text)}
        for role, text in _TURN_PATTERN.findall(conversation)
    ]
