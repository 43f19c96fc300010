"""Find credentials in documents and take them out.

Known forms are found by their patterns. Others are judged by compression: a
string that follows a word such as "bearer" or "credential" is compressed
together with the text around it, by a zstandard compressor primed with common
identifiers. Names, paths and words repeat what the compressor knows and cost
few more bytes; a random key costs about as many as it has. So that rare words
aren't taken for keys, a string must also cost more than the words of technical
prose do when both are written as words, in lower case and with their parts apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pydoc_data.topics import topics
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.text_batches import add_columns, as_texts

KINDS = ("assign", "access", "hex", "novel")

#: A value assigned to a name that says it is secret; an access key id; a long lower-case hexadecimal number.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGN_LENGTH, ACCESS_LENGTH = 8, 16

#: Words after which a string may be a secret, and how many characters after them it may begin.
SENSITIVE_WORDS = r"passw(?:or)?d|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key|credential|bearer|authorization|signature|pwd"
SENSITIVE = re.compile(SENSITIVE_WORDS, re.ASCII | re.IGNORECASE)
REACH = 40
LEAST_LENGTH = 8
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-][A-Za-z0-9+/_=-]{{{LEAST_LENGTH - 1},}}")
#: Numbers, dates and times are no secrets, however their digits look.
NUMBER = re.compile(r"[0-9.+_eEjTZ/:=-]{1,24}")
#: Text on each side of a candidate that it is compressed with, and the added bytes per character from which it is random.
AROUND = 256
NOVEL = 0.7
#: In a shorter string, a byte more or less decides; it must be random beside less text, too.
SHORT, LESS_AROUND = 16, (192, 128)

#: Where the parts of a name or a key meet.
JOINTS = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|[+/_=-]+")
#: Characters of prose that the compressor is primed with, and those of each of the texts to which a string is added.
PROSE, PROSE_TEXT = 100_000, 1500

#: A text without a match of this pattern holds nothing of interest.
WORTH_READING = f"(?i:{SENSITIVE_WORDS}|apikey)|AKIA[A-Z0-9]|[0-9a-f]{{32}}"

#: What code and configuration are full of; strings made of these aren't secrets.
IDENTIFIERS = """
example placeholder changeme your_password_here your-api-key xxxxxxxxxxxxxxxx 0123456789abcdef 1234567890
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ application/json authorization_endpoint token_endpoint
access_token refresh_token id_token token_type expires_in client_id client_secret redirect_uri response_type
grant_type username password_hash password_reset_token csrf_token session_id user_id created_at updated_at
getElementById addEventListener querySelector toString hashCode equals constructor prototype function return
import export default class public private protected static final void string integer boolean number object
array undefined null true false config configuration settings environment production development staging test
localhost 127.0.0.1 http https www index.html charset=utf-8 content-type content-length user-agent accept-encoding
/usr/local/bin /etc/ssl/certs /var/log /home/user README.md package.json requirements.txt Dockerfile version-1.0.0
2020-01-01 2024-12-31 00:00:00 sha256 sha512 md5 base64 utf-8 ascii public_key private_key certificate signature
"""

#: Stands before all surroundings: after a few words only, the compressor's fixed costs would make any word look random.
BEFORE = """Every request is signed before it leaves the machine; see the table below for the 12 fields (name, type, size)
that Bob's client sends, e.g. 'X-Trace: 7f' or "Zone=EU". Questions? Write to us, and we will look into it.
access_token refresh_token id_token token_type expires_in client_id client_secret redirect_uri response_type
"""


@lru_cache(maxsize=1)
def compressor() -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False, write_dict_id=False)


def novelty(text: str, start: int, end: int, reach: int = AROUND) -> float:
    """Bytes that ``text[start:end]`` adds to its compressed surroundings, per character."""
    around = BEFORE + text[max(0, start - reach) : start] + text[end : end + reach]
    size = lambda x: len(compressor().compress(x.encode()))
    return (size(around + "\n" + text[start:end]) - size(around + "\n")) / (end - start)


@lru_cache(maxsize=1)
def prose_texts() -> tuple[zstandard.ZstdCompressor, list[tuple[str, int]]]:
    """A compressor primed with technical prose, and four other texts of that prose with their compressed sizes.

    The prose is the manual that comes with Python.
    """
    prose = "\n".join(topics[name] for name in sorted(topics)).lower()
    primed = zstandard.ZstdCompressionDict(prose[-PROSE:].encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    primed.precompute_compress(level=9)
    compress = zstandard.ZstdCompressor(dict_data=primed, write_content_size=False, write_dict_id=False)
    step = (len(prose) - PROSE) // 4
    texts = [prose[i * step : i * step + PROSE_TEXT + 13 * i] for i in range(4)]
    return compress, [(t, len(compress.compress(t.encode()))) for t in texts]


@lru_cache(maxsize=100_000)
def is_wordless(candidate: str) -> bool:
    """Whether a string isn't made of words: it adds nearly as much to prose as to its surroundings if it is random.

    Nearly all words and names add less. The mean over several texts counts, as one byte more or less would decide in each.
    """
    if NUMBER.fullmatch(candidate):
        return False
    compress, texts = prose_texts()
    words = JOINTS.sub(" ", candidate).lower()
    added = sum(len(compress.compress(f"{text} {words}".encode())) - size for text, size in texts)
    return added >= len(texts) * (NOVEL * len(candidate) - 1)


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Strings of letters, digits and a few marks that begin shortly after a sensitive word."""
    done = 0
    for word in SENSITIVE.finditer(text):
        at = max(done, word.end())
        while found := CANDIDATE.search(text, at, word.end() + REACH + LEAST_LENGTH):
            at = done = CANDIDATE.match(text, found.start()).end()
            yield found.start(), at


def find_secrets(text: str) -> list[tuple[str, int, int, int, float]]:
    """(kind, start, end, start of the secret itself, novelty) in code points, ordered by start and kind.

    Matches of the known forms are always reported; other candidates only if they are novel and apart from those.
    """
    found = [(0, *m.span(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    found += [(1, *m.span(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    found += [(2, *m.span(), m.start()) for m in HEX.finditer(text)]
    known = sorted((start, end) for _, start, end, _ in found)
    measured = [(start, kind, end, value, novelty(text, value, end)) for kind, start, end, value in found]
    i = 0
    for start, end in candidates(text):
        while i < len(known) and known[i][1] <= start:
            i += 1
        if i < len(known) and known[i][0] < end or not is_wordless(text[start:end]) or (added := novelty(text, start, end)) < NOVEL:
            continue
        if end - start >= SHORT or all(novelty(text, start, end, reach) >= NOVEL for reach in LESS_AROUND):
            measured.append((start, 3, end, start, added))
    return [(KINDS[kind], start, end, value, added) for start, kind, end, value, added in sorted(measured)]


def secrets_of(texts: pa.Array) -> list[list[tuple[str, int, int, int, float]]]:
    """Each text's secrets; a fast search first sets aside the texts without any."""
    worth = pc.fill_null(pc.match_substring_regex(texts, WORTH_READING), False).to_pylist()
    return [find_secrets(text) if w else [] for text, w in zip(as_texts(texts), worth)]


SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("secret_start", T.LongType()),
            T.StructField("novelty", T.DoubleType()),
        ]
    )
)


def scan_secrets(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``secrets``: where each secret is in the whole text. Null and empty texts have none."""
    names = SPANS.elementType.fieldNames()
    kind = pa.list_(pa.struct(dict(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64())))))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([[dict(zip(names, s)) for s in found] for found in secrets_of(batch.column(text))], kind)]

    return add_columns(docs, text, [T.StructField("secrets", SPANS)], compute, keep)


def redacted(text: str, mask: str = "[secret]") -> str:
    """The text with every secret replaced; overlapping ones together."""
    out, at = [], 0
    for start, end in sorted((value, end) for _, _, end, value, _ in find_secrets(text)):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """All documents and columns, with the secrets in their texts replaced by a mask. Null texts stay null."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(text)
        worth = pc.fill_null(pc.match_substring_regex(texts, WORTH_READING), False).to_pylist()
        return [pa.array([redacted(t) if w else t for t, w in zip(texts.to_pylist(), worth)], pa.string())]

    return add_columns(docs, text, [T.StructField(text, T.StringType())], compute, docs.columns).select(*docs.columns)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """How many secrets of each known form every document holds, and where all of them are."""
    found = scan_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(F.array_join(F.transform(known, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", place), ",").alias("spans"),
        count("novel"),
    )
