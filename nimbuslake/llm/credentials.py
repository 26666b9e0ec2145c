"""Finding credentials in text.

Patterns find values assigned to a credential's name, access keys and long hex
strings. Text that names a credential in freer wording ("my passphrase is ...")
holds ordinary words as often as secrets, so what follows is judged by how hard
it would be to guess: the cheapest way to build the value from dictionary
words, dates, repeats, keyboard walks and brute-forced characters. Values whose
cheapest way still takes many guesses are reported too."""

from __future__ import annotations

import base64
import math
import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbuslake.llm.arrow import add_columns, documents

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A credential's name, perhaps part of a longer one (aws_secret_access_key), at most two joining words or signs, and the value.
CONTEXT = re.compile(
    r"""(?<![^\W_])(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_ -]?key|credentials?|bearer)(?:[_-][a-z0-9]+){0,4}(?![^\W_])["']?"""
    r"""(?:\s{0,3}(?:is|was|=>|->|:=|[:=]))?\s{0,3}["'`]?([^\s"'`<>]{6,})""", re.I | re.A)
#: Keys side by side, and the alphabet.
ROWS = ("abcdefghijklmnopqrstuvwxyz", "`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
#: Very common parts of passwords, most frequent first.
WORDS = """password qwerty dragon monkey letmein football baseball master shadow sunshine princess welcome
login admin hello freedom whatever trustno starwars summer winter spring autumn love secret test guest root user
change please default example sample dummy token value string none null true false your here this that the and
with from have will been when what which their there about would could should other after first also into only
some them then than over such most more time very these name company system service server access account email
public private security information number""".split()
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                   r"|(?:0?[1-9]|[12]\d|3[01])[-/.](?:0?[1-9]|1[0-2])[-/.](?:19|20)?\d\d")


WALK, TURN = 4.0, 2.0  #: bits for a keyboard walk's direction and length, and for each turn
_REPEAT = re.compile(r"(.{1,8}?)\1{32,}", re.S)


@lru_cache(maxsize=1)
def common_words() -> dict[str, float]:
    """Bits to guess each common word or part of one: ``WORDS``, then those of
    the vocabularies in the folder TOKENIZER_DIR, which are ordered by frequency."""
    bits = {w: math.log2(k + 2) for k, w in enumerate(WORDS)}
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            for k, line in enumerate(f):
                word = base64.b64decode(line.split()[0]).decode("utf-8", "replace").strip().lower()
                if 3 <= len(word) <= 20 and word.isalpha():
                    bits[word] = min(bits.get(word, math.inf), math.log2(len(WORDS) + k + 2))
    return bits


@lru_cache(maxsize=1)
def _steps() -> dict[str, int]:
    """Pairs of neighbouring keys, with the direction from one to the other."""
    right = {a + b: 1 for row in ROWS for a, b in zip(row, row[1:], strict=False)}
    return right | {p[::-1]: -1 for p in right}


def _brute(c: str) -> float:
    """Bits to guess one character when its class is known."""
    return math.log2(10 if c.isdigit() else 26 if c.isalpha() else 33)


def guess_bits(value: str, words: dict[str, float] | None = None, enough: float = math.inf) -> float:
    """The base-2 logarithm of how many guesses the cheapest segmentation of
    ``value`` takes. Each segment also costs a bit for its kind. The whole value
    counts, but once every way to begin it takes ``enough`` bits, the search ends
    with what it has; of a part repeated many times, 33 copies are read."""
    ranks, steps = words or common_words(), _steps()
    value = _REPEAT.sub(lambda m: m[1] * 33, value)
    low = value.lower()
    longest = 20
    cost = [0.0] + [math.inf] * len(value)
    walks = {1: math.inf, -1: math.inf}  # the cheapest way to here that is on a keyboard walk, by its direction
    for i in range(len(value)):
        if i % 64 == 63 and (least := min(*cost[i:i + 400], *walks.values())) >= enough:
            return least
        here = cost[i] + 1
        cost[i + 1] = min(cost[i + 1], cost[i] + _brute(value[i]) + (0.5 if value[i].isupper() else 0))
        for j in range(i + 3, min(i + longest, len(value)) + 1):
            if low[i:j] in ranks:
                capitals = 0 if value[i:j].islower() else 1 if value[i + 1:j].islower() else j - i
                cost[j] = min(cost[j], here + ranks[low[i:j]] + capitals)
        if date := _DATE.match(value, i):
            cost[date.end()] = min(cost[date.end()], here + math.log2(365 * 60))
        way = steps.get(low[i - 1:i + 1]) if i else None
        # a walk goes on, turns, or began at the key before: a start, a direction and a length
        walks = {d: min(walks[d], walks[-d] + TURN, cost[i - 1] + 1 + math.log2(47) + WALK) if d == way else math.inf for d in walks}
        cost[i + 1] = min(cost[i + 1], *walks.values())
        for unit in range(1, min(8, (len(value) - i) // 2) + 1):
            times = 1
            while value.startswith(value[i:i + unit], i + times * unit):
                times += 1
                end = i + times * unit
                if end - i >= 3:
                    cost[end] = min(cost[end], here + sum(map(_brute, value[i:i + unit])) + math.log2(times))
    return cost[-1]


def find_credentials(text: str, least_bits: float = 36.0, words: dict[str, float] | None = None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each credential in characters, in order of place
    and then of kind. A value found by a pattern isn't reported again."""
    found = []
    lower = text.lower()
    if any(k in lower for k in ("passw", "secret", "token", "api")):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if any(k in lower for k in ("pass", "pwd", "secret", "token", "api", "credential", "bearer")):
        taken = list(found)
        for m in CONTEXT.finditer(text):
            value = m[1].rstrip(".,;:!?)]}")
            start, end = m.start(1), m.start(1) + len(value)
            if (len(value) >= 6 and not any(a < end and start < b for _, a, b in taken)
                    and guess_bits(value, words, least_bits) >= least_bits):
                found.append(("guess", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def with_credentials(docs: DataFrame, text: str = "text", least_bits: float = 36.0) -> DataFrame:
    """``docs`` with ``credentials``, the spans found in each text (start and
    end in characters, end excluded). A null text has none."""
    words = common_words()

    def make(rows: pa.RecordBatch) -> dict[str, list]:
        return {"credentials": [[{"kind": k, "start": a, "end": b} for k, a, b in find_credentials(t or "", least_bits, words)]
                                for t in rows.column(text).to_pylist()]}
    return add_columns(docs, make, {"credentials": "array<struct<kind:string,start:bigint,end:bigint>>"}, text)


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of credentials by kind in every document, and their places."""
    found = with_credentials(documents(spark, tables_dir).select("doc_id", "text")).drop("text")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.filter("credentials", lambda s: s["kind"] == kind)
    return found.select(
        "doc_id", *[F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(joined(F.filter("credentials", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        joined(F.col("credentials")).alias("spans"))
