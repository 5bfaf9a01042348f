"""Finds secrets in whole texts: known forms, and random strings by their token efficiency.

A tokenizer's vocabulary holds the strings that people write often, so words and names take
few tokens. A key drawn at random has about as many tokens as half its characters. Digests
and identifiers of well-known shapes look just as random and are left out.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.llm.word_ids import tokenizer_file
from varda.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGNED_CHARS = 8
#: One of these is in every assignment, in lower case.
ASSIGNMENT_HINTS = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Every access key, hex string and random string lies in one such run.
LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}")

#: Random strings have fewer characters for each token than this.
CHARS_PER_TOKEN = 2.2
RANDOM_CHARS = 20
#: Hex digests of the usual lengths, UUIDs, and numbers.
KNOWN_IDENTIFIER = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9_+/-]+)",
    re.IGNORECASE,
)
HAS_LETTER_AND_DIGIT = re.compile(r"(?=.*[A-Za-z])(?=.*[0-9])")

#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class SecretScanner:
    """Finds the secrets of a text; ``ranks`` is a tiktoken vocabulary file's content."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding(
            "secrets",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
            special_tokens={},
        )

    def __reduce__(self):
        return SecretScanner, (self.ranks,)

    def is_random(self, run: str) -> bool:
        """Whether a string is long, mixed, of no known shape, and poor in characters per token."""
        return (
            len(run) >= RANDOM_CHARS
            and HAS_LETTER_AND_DIGIT.match(run) is not None
            and KNOWN_IDENTIFIER.fullmatch(run) is None
            and len(run) < CHARS_PER_TOKEN * len(self.encoding.encode_ordinary(run))
        )

    def __call__(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) of each secret in order, in characters, the end exclusive.

        A random string that overlaps a secret of a known form is not listed again.
        """
        spans = []
        lower = text.lower()
        if any(hint in lower for hint in ASSIGNMENT_HINTS):
            spans += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= ASSIGNED_CHARS]
        assignments, at = list(spans), 0
        for run in LONG_RUN.finditer(text):
            start, end = run.span()
            while at < len(assignments) and assignments[at][2] <= start:
                at += 1
            known = [("access", *m.span()) for m in ACCESS_KEY.finditer(text, start, end)]
            known += [("hex", *m.span()) for m in HEX.finditer(text, start, end)]
            assigned = at < len(assignments) and assignments[at][1] < end
            if not known and not assigned and self.is_random(run[0]):
                known.append(("random", start, end))
            spans += known
        return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _scanner(docs: DataFrame, ranks_path: str):
    with open(ranks_path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(SecretScanner(file.read()))


def find_secrets(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end), to rows with a ``text``.

    Null and empty texts have none. Other columns pass through.
    """
    docs = docs.drop("secrets")
    shared = _scanner(docs, ranks_path)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": k, "start": a, "end": b} for k, a, b in shared.value(text.as_py() or "")]
                for text in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "secrets"]
            )

    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return docs.mapInArrow(run, docs.select("*", empty.alias("secrets")).schema)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace each secret by the mark ``[secret]``; overlapping ones share a mark."""
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact_secrets(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Replace the secrets in every ``text``; all rows and columns stay, null texts too.

    ``n_chars``, if there, is counted anew for texts that changed.
    """
    shared = _scanner(docs, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            clean = [text and redact(text, shared.value(text)) for text in texts]
            columns = {name: batch[name] for name in batch.schema.names}
            columns["text"] = pa.array(clean, batch["text"].type)
            if "n_chars" in columns:
                counts = columns["n_chars"]
                new = [n if a == b else len(b) for n, a, b in zip(counts.to_pylist(), texts, clean)]
                columns["n_chars"] = pa.array(new, counts.type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """List the secrets of every document.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``, ``base_sha256``
    (of the comma-joined kind:start:end of these three kinds), ``n_random`` and ``spans``
    (all kinds, joined likewise). The vocabulary defaults to ``byte_bpe_50k.tiktoken`` in the
    folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, ranks_path or tokenizer_file("byte_bpe_50k.tiktoken")).drop("text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *(count(kind) for kind in KINDS[:3]),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("random"),
    )
