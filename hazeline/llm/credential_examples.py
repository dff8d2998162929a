"""Generate synthetic examples of common credentials, in their published formats, and of long benign tokens."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# The placeholders {name:n} and {name:n-m} expand to n, or n to m, random characters from the named alphabet.
_ALPHABETS = {
    "digit": digits,
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "hex": digits + "abcdef",
    "HEX": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base62": ascii_letters + digits,
    "base64": ascii_letters + digits + "+/",
    "url": ascii_letters + digits + "-_",
}
CREDENTIAL_FORMATS = {
    "aws": ("AKIA{base32:16}", "ASIA{base32:16}"),
    "github": ("ghp_{base62:36}", "gho_{base62:36}", "ghs_{base62:36}"),
    "gitlab": ("glpat-{url:20}",),
    "google": ("AIza{url:35}",),
    "slack": (
        "xoxb-{digit:11-13}-{digit:11-13}-{base62:24}",
        "xoxp-{digit:11-13}-{digit:11-13}-{base62:24}",
    ),
    "stripe": ("sk_live_{base62:24-40}", "rk_live_{base62:24-40}"),
    "jwt": ("eyJhbGciOi{url:10-26}.eyJ{url:30-150}.{url:43}",),
    "upperhex": ("{HEX:32}", "{HEX:40}", "{HEX:64}"),
    "random": ("{base62:24-48}", "{base64:40}", "{base64:43}=", "{url:32-64}"),
}
# {word} expands to a common word in lowercase, {Word} in title case and {WORD} in uppercase.
BENIGN_FORMATS = {
    "word": ("{word}{word}{word}", "{Word}{word}{word}{word}", "{word}-{word}-{word}"),
    "capitals": ("{WORD}{WORD}{WORD}", "{WORD}_{WORD}_{WORD}", "{upper:16-24}"),
    "letters": ("{lower:16-30}", "{upper:1}{lower:15-29}"),
    "identifier": (
        "{word}{Word}{Word}{Word}",
        "{Word}{Word}{upper:2-4}{Word}{digit:0-2}",
        "{word}_{word}_{word}",
    ),
    "address": (
        "{word}{digit:0-2}.{word}.{lower:2-3}",
        "//{word}.{lower:3}/{Word}/{word}-{digit:1-6}.{lower:2-4}",
    ),
    "number": (
        "{digit:16-30}",
        "{digit:1-3}.{digit:15-18}",
        "{digit:4}-{digit:2}-{digit:2}T{digit:6}Z",
    ),
}
_COMMON_WORDS = (
    "about account action application buffer check client config connection content default development element "
    "error event example factory file from get handler image index information international job key list manager "
    "message name number object page quality query request response service set size string system table text the "
    "time type update user value version view window with"
).split()
_FIELD = re.compile(r"\{(\w+)(?::(\d+)(?:-(\d+))?)?\}")


def generate_examples(formats: Sequence[str], n: int, seed: int = 0) -> list[str]:
    """Generate ``n`` random strings, cycling through ``formats``."""
    rng = random.Random(seed)

    def expand_placeholder(match: re.Match) -> str:
        name, min_len, max_len = match.groups()
        if name in _ALPHABETS:
            return "".join(
                rng.choices(
                    _ALPHABETS[name],
                    k=rng.randint(int(min_len), int(max_len or min_len)),
                )
            )
        word = rng.choice(_COMMON_WORDS)
        return {"word": word, "Word": word.title(), "WORD": word.upper()}[name]

    return [_FIELD.sub(expand_placeholder, formats[i % len(formats)]) for i in range(n)]
