"""Made-up texts with one secret or one look-alike each, to train a secret filter before people have labelled any.

All values are random; none was ever in use.
"""

from __future__ import annotations

import random
import string

NAMES = ["password", "passwd", "pwd", "DB_PASSWORD", "token", "access_token", "api_key", "apiKey", "secret", "client_secret", "private_key", "credential"]
SIGNS = [' = "{}"', "={}", ": {}", "='{}'", '": "{}"', " := `{}`"]
BEFORE = ["", "Then we set ", "use ", "\n", "// ", "and so the "]
AFTER = ["", " and more words", ", he said", "\n", "; next line", " in all"]
WORDS = ("user session table name path file main server project report data release config value order group node client "
         "update image account service index source system").split()
LETTERS, CODE = string.ascii_lowercase, string.ascii_letters + string.digits


def _some(draw: random.Random, letters: str, least: int, most: int) -> str:
    return "".join(draw.choices(letters, k=draw.randint(least, most)))


def _secret(draw: random.Random) -> str:
    """A value assigned to a credential name, a key as services issue them, or a private key."""
    kind = draw.random()
    if kind < 0.7:
        value = draw.choice([
            lambda: _some(draw, "0123456789abcdef", 16, 64), lambda: _some(draw, CODE + "+/", 16, 60), lambda: _some(draw, CODE + "!&%$#@*-", 7, 20),
            lambda: _some(draw, LETTERS, 4, 9) + _some(draw, string.digits, 1, 4), lambda: _some(draw, LETTERS, 8, 24)])()
        return draw.choice(NAMES) + draw.choice(SIGNS).format(value)
    if kind < 0.75:
        return draw.choice(NAMES[:4]) + draw.choice(SIGNS).format(_some(draw, string.digits, 6, 10))
    if kind < 0.8:
        return draw.choice(NAMES) + f'="{" ".join(_some(draw, LETTERS, 2, 6) for _ in range(4))}; {_some(draw, LETTERS, 3, 5)}"'
    if kind < 0.95:
        return draw.choice(["ghp_" + _some(draw, CODE, 36, 36), "sk_live_" + _some(draw, CODE, 24, 30), "hf_" + _some(draw, CODE, 34, 34),
                            "AKIA" + _some(draw, string.ascii_uppercase + "234567", 16, 16), "glpat-" + _some(draw, CODE, 20, 24)])
    lines = "\n".join(_some(draw, CODE + "+/", 64, 64) for _ in range(draw.randint(2, 8)))
    return f"-----BEGIN RSA PRIVATE KEY-----\n{lines}" + draw.choice(["", "\n-----END RSA PRIVATE KEY-----"])


def _look_alike(draw: random.Random) -> str:
    """A stand-in, a name or a place after a credential name, or a code that is nobody's secret."""
    words = draw.choices(WORDS, k=draw.randint(2, 4))
    if draw.random() < 0.5:
        value = draw.choice([
            "None", "null", "true", "string", "<token>", "${TOKEN}", "xxxxxxxx", "[SECRET]", "os.environ", f"get_{words[0]}()", f"self.{words[0]}", f"{words[0]}[0]",
            "_".join(words), "-".join(words), "/".join(words), "/" + "/".join(words) + ".txt", "_".join(words) + str(draw.randint(1, 99)), "your-" + words[0]])
        return draw.choice(NAMES) + draw.choice(SIGNS).format(value)
    return draw.choice([
        lambda: f"/{'/'.join(words)}{draw.randint(1, 999)}/{words[0]}.txt", lambda: "-".join(words) + f"-{draw.randint(1990, 2040)}",
        lambda: "commit " + _some(draw, "0123456789abcdef", 40, 40), lambda: "card " + _some(draw, string.digits, 16, 16), lambda: "call " + _some(draw, string.digits, 8, 12),
        lambda: f"tokens: {draw.randint(10 ** 7, 10 ** 9)}", lambda: f"the secret: {_some(draw, LETTERS, 2, 5)} {_some(draw, LETTERS, 3, 6)} to all",
        lambda: "id " + "-".join(_some(draw, "0123456789abcdef", k, k) for k in (8, 4, 4, 4, 12)), lambda: _some(draw, CODE, 8, 40) + "9"])()


def made_up_texts(n: int = 6000, seed: int = 11) -> tuple[list[tuple[int, str, int]], str]:
    """Rows ``id, text, label`` with their schema; every second text has a secret."""
    draw = random.Random(seed)
    return [(i, draw.choice(BEFORE) + (_secret if i % 2 else _look_alike)(draw) + draw.choice(AFTER), i % 2) for i in range(n)], "id long, text string, label int"
