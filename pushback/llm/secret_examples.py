"""Synthetic labelled examples to bootstrap the secret scanner, covering formats that a corpus may lack.

All values are randomly generated. None is a real credential.
"""

import random
import string
import uuid
from collections.abc import Callable

from pushback.llm.char_cnn import Example

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
# Publicly documented prefixes of API keys and tokens.
_KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "rk_live_",
    "AIza",
    "npm_",
    "hf_",
    "SG.",
)
_WORDS = """
    the of and to in is for with this that from you use your our new data file user name value server client request
    response config build update report account service page table stream order result window manager factory der die
    und mit les des pour dans que los para con
""".split()
_SECRET_NAMES = "pwd db_pass passphrase password private_key accessKey auth client_secret token".split()
_PLACEHOLDERS = (
    "changeme",
    "<your-key-here>",
    "${API_TOKEN}",
    "xxxxxxxxxxxx",
    "********",
    "example",
    "REDACTED",
)
_DIGEST_NAMES = (
    "commit ",
    "revision ",
    "checksum: ",
    "etag: ",
    "build ",
    "request_id=",
    "version ",
    "order no. ",
)


class _ExampleGenerator(random.Random):
    """Generates synthetic secrets and benign hard negatives, each as (prefix, value, suffix)."""

    def characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def word(self) -> str:
        if self.random() < 0.5:
            return self.choice(_WORDS)
        syllables = range(self.randint(1, 3))
        return "".join(
            self.characters("bcdfghlmnprstvw", 1, 2) + self.choice("aeiouéä")
            for _ in syllables
        )

    def prose(self) -> str:
        words = (self.word() for _ in range(self.choice([0, 1, 8, 8, 8, 8])))
        return " ".join(
            self.choice([word] * 8 + [f"{word},", f"{word}.", word.title()])
            for word in words
        )

    def name(self) -> str:
        words = self.choices(_WORDS, k=self.randint(3, 5))
        joined = self.choice(
            [
                words[0] + "".join(words[1:2] + [word.title() for word in words[2:]]),
                "_".join(words),
            ]
        )
        return joined + self.choice(["", "", "2", "V2", "_v1", "64"])

    def assigned(self, value: str) -> tuple[str, str, str]:
        name = self.choice(_SECRET_NAMES)
        quote = self.choice(["", "", '"', "'"])
        return (
            self.choice([name, name.upper()]) + self.choice(["=", " = ", ": "]) + quote,
            value,
            quote,
        )

    def secret(self) -> tuple[str, str, str]:
        key = self.characters(_ALPHANUMERIC + self.choice(["", "", "+/", "-_"]), 20, 48)
        password = self.choice(
            [
                self.characters(_ALPHANUMERIC + "!#$%&*", 8, 20),
                self.word().title()
                + self.word()
                + self.characters(string.digits, 2, 4)
                + self.choice("!#$%"),
            ]
        )
        jwt = ".".join(
            prefix + self.characters(_ALPHANUMERIC + "-_", 20, 40)
            for prefix in ("eyJ", "eyJ", "")
        )
        return self.choice(
            [
                ("", self.choice(_KEY_PREFIXES) + key, ""),
                (
                    "",
                    self.choice(["AKIA", "ASIA"])
                    + self.characters(string.ascii_uppercase + string.digits, 16, 16),
                    "",
                ),
                ("", jwt, ""),
                ("", key, ""),
                (
                    self.choice(["Authorization: Bearer ", "Basic ", "x-api-key "]),
                    key,
                    "",
                ),
                (
                    f"{self.choice(['postgres', 'https', 'redis'])}://{self.word()}:",
                    password,
                    f"@{self.word()}.example",
                ),
                self.assigned(self.choice([key, self.characters(_HEX, 16, 64)])),
                self.assigned(password),
            ]
        )

    def harmless(self) -> tuple[str, str, str]:
        def generate_digit_groups(count: int, max_length: int) -> list[str]:
            return [self.characters(string.digits, 1, max_length) for _ in range(count)]

        host = f"{self.word()}{self.randint(0, 99)}.{self.word()}.{self.choice(['com', 'org', 'net'])}"
        mailbox = (
            f"{self.characters(string.ascii_lowercase, 4, 12)}.{self.randint(0, 9999)}"
        )
        path = (
            "/".join(self.choices(_WORDS, k=3))
            + f"{self.choice('-_/')}{self.randint(1, 2030)}.html"
        )
        return self.choice(
            [
                ("", self.characters(string.digits, 12, 19), ""),
                (
                    "",
                    self.choice(".-").join(
                        generate_digit_groups(4, self.choice([3, 4]))
                    ),
                    "",
                ),
                (
                    "",
                    "-".join(generate_digit_groups(3, 4))
                    + "T"
                    + self.characters(string.digits, 2, 6),
                    "",
                ),
                (f"{mailbox}@", host, ""),
                ("", mailbox, f"@{host}"),
                self.choice([("https:", f"//{host}/{path}", ""), ("", path, "")]),
                ("", self.name(), self.choice(["", "()"])),
                (
                    "",
                    self.word()
                    + self.word()
                    + self.choice(["", "."])
                    + self.word().title()
                    + self.word(),
                    "",
                ),
                (
                    self.choice(["", "id: ", "uuid="]),
                    str(uuid.UUID(int=self.getrandbits(128), version=4)),
                    "",
                ),
                (self.choice(_DIGEST_NAMES), self.characters(_HEX, 12, 31), ""),
                self.assigned(self.choice(_PLACEHOLDERS)),
                self.assigned(
                    self.choice(
                        [
                            self.name(),
                            f"config.{self.name()}",
                            self.word() + self.word(),
                        ]
                    )
                ),
            ]
        )

    def in_prose(
        self, generate_value: Callable[[], tuple[str, str, str]], context_chars: int
    ) -> Example:
        prefix, value, suffix = generate_value()
        before = self.prose() + self.choice("   \n") + prefix
        after = suffix + self.choice([" ", " ", " ", "\n", ". ", ", "]) + self.prose()
        return Example(
            before.lstrip()[-context_chars:], value, after.rstrip()[:context_chars]
        )


def generate_synthetic_examples(
    count: int, context_chars: int, seed: int = 0
) -> list[tuple[Example, bool]]:
    """Return (example, is_secret) pairs with alternating labels and up to `context_chars` of context on each side."""
    rng = _ExampleGenerator(seed)
    labels = (i % 2 == 0 for i in range(count))
    return [
        (rng.in_prose(rng.secret if label else rng.harmless, context_chars), label)
        for label in labels
    ]
