"""Synthetic secrets and hard negatives, injected into real text to train the tagger.

Corpora have no labels for secrets, and real secrets should not be retained for training. All values
here are randomly generated and are not valid credentials.
"""

import random
import string
import uuid

_HEX = string.digits + "abcdef"
_UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"

# Publicly documented API key prefixes.
_KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "rk_test_",
    "hf_",
    "npm_",
    "AIza",
)
# Secret and non-secret config key names, and templates for assigning them values.
_SECRET_NAMES = (
    "password passwd pwd pass passphrase secret token apikey api_key api-key access_key secret_key"
    " private_key client_secret auth auth_token credential credentials db_pass signing_key"
).split()
_NON_SECRET_NAMES = (
    "name user host port path version id title date level mode url size type".split()
)
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
    "--{}={}",
)
# Templates for secrets that appear outside an assignment.
_KEY_CONTEXTS = (
    "{}",
    '"{}"',
    "({})",
    "{}.",
    "{},",
    "Bearer {}",
    "Authorization: Bearer {}",
)
_PASSWORD_CONTEXTS = ("password is {}", "postgres://admin:{}@db.example.com/main")
# Phrases with secret-related keywords but no actual secrets.
_HARMLESS_PHRASES = (
    "the password is required",
    "a token of thanks",
    "keep it secret",
    "the key point",
    "reset your password",
    "password: none",
    "the bearer of news",
)


def inject_secrets(text: str, rng: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """Insert secrets and hard negatives between words, returning the text and the secret spans."""
    words = text.split(" ")
    alpha_words = [word for word in words if word.isalpha()] or ["value"]
    num_insertions = rng.choice((0, 1, 2, 4, 8, 24))
    separator = rng.choice(" \n")
    augmented, spans, prev_position = "", [], 0
    for position in sorted(rng.choices(range(len(words) + 1), k=num_insertions)):
        augmented += " ".join(words[prev_position:position]) + separator
        prev_position = position
        if rng.random() < 0.5:
            augmented += _random_hard_negative(rng, alpha_words) + separator
        else:
            context, secret = _random_secret(rng, alpha_words)
            start = len(augmented) + context.index("{}")
            spans.append((start, start + len(secret)))
            augmented += context.format(secret) + separator
    return augmented + " ".join(words[prev_position:]), spans


def _random_secret(rng: random.Random, words: list[str]) -> tuple[str, str]:
    name = rng.choice((str.lower, str.upper))(rng.choice(_SECRET_NAMES))
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(name, "{}")
    if rng.random() < 0.7:
        return rng.choice((assignment, *rng.choices(_KEY_CONTEXTS, k=2))), _random_key(
            rng
        )
    word = rng.choice(words).title()
    number = rng.randrange(10**4)
    weak_password = word + rng.choice(("", "_", "!")) + str(number)
    password = rng.choice((weak_password, _random_string(rng, _BASE62, 8, 16)))
    return (
        rng.choice((assignment, assignment, rng.choice(_PASSWORD_CONTEXTS))),
        password,
    )


def _random_key(rng: random.Random) -> str:
    return rng.choice(
        (
            _random_string(rng, _HEX, 24, 64),
            _random_string(rng, _HEX, 32, 64).upper(),
            _random_string(rng, _UPPER_ALPHANUMERIC, 20, 32),
            _random_string(rng, _BASE62, 20, 64),
            _random_string(rng, _BASE62, 4, 4)
            + _random_string(rng, _BASE64, 32, 56)
            + _random_string(rng, _BASE62, 4, 4),
            rng.choice(_KEY_PREFIXES) + _random_string(rng, _BASE62, 20, 48),
            rng.choice(_KEY_PREFIXES) + _random_string(rng, _BASE62, 20, 48),
            f"xoxb-{_random_string(rng, string.digits, 10, 13)}-{_random_string(rng, _BASE62, 24, 24)}",
            "eyJ" + ".".join(_random_string(rng, _BASE62, 17, 60) for _ in range(3)),
        )
    )


def _random_hard_negative(rng: random.Random, words: list[str]) -> str:
    a, b, c = rng.choices(words, k=3)
    x, y, z = (rng.randrange(1, limit) for limit in (13, 29, 256))
    value = rng.choice(
        (
            a,
            str(uuid.UUID(int=rng.getrandbits(128))),
            _random_string(rng, _HEX, 6, 8),
            _random_string(rng, string.digits, 2, 19),
            f"20{y:02d}-{x:02d}-{y:02d}T{x:02d}:{y:02d}",
            f"v{x}.{y}.{z}",
            f"{z}.{x}.{y}.{z}",
            f"+{x} ({z}) 555-{rng.randrange(10**4):04d}",
            f"{a}.{y}@mail{x}.example.com",
            f"https://{a}.example.org/{b}/{z}",
            f"{a}{b.title()}{c.title()}",
            f"{a}_{b}_{c}".upper(),
            f"{a}{x}",
        )
    )
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice((*_NON_SECRET_NAMES, b, c)), value
    )
    return rng.choice(
        (value, value, assignment, assignment, rng.choice(_HARMLESS_PHRASES))
    )


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
