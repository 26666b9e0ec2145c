"""Aligning the tokens of two tokenizers over the same text.

Both cut the text into tokens. Their spans give coarse cuts: a token that ends
between two characters ends at a known byte. Where a character is split over
several tokens, the decoded bytes of the tokens tell where each ends. Between
places where tokens of both end lie groups, such as one word that is two tokens
here and three there, and tokens that share a byte are linked.

How many documents hold a link is counted over the whole corpus. Documents are
dealt to bundles as they are read. A bundle asks once for the counts of the
links it holds, so documents never meet all links, nor one task all documents."""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nimbuslake.llm.arrow import documents, pieces, written
from nimbuslake.llm.chunks import SPANS_A_CUT, ChunkCache

BUNDLE_LINKS = 4_000_000  #: distinct links of documents, summed, after which a bundle is closed


class Alignment(NamedTuple):
    """Two tokenizations of one stretch of text."""
    n_a: int
    n_b: int
    n_groups: int
    links: bytes  #: of each linked pair, in order, a * (size of b's vocabulary) + b as 64-bit integers
    groups: str  #: "a1,a2|b1" for each group, joined by ";"


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable Latin-1 characters for themselves, the others, in order, from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}


class Aligner:
    """Aligns texts by a byte-level vocabulary (a) and a sentence-piece model (b)."""

    def __init__(self, a_json: bytes, b_model: bytes):
        self.a = Tokenizer.from_buffer(a_json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        alphabet = byte_level_alphabet()
        special = self.a.get_added_tokens_decoder()
        self.a_bytes = {i: t.encode() if i in special else bytes(alphabet[c] for c in t)
                        for t, i in self.a.get_vocab().items()}
        b = self.b
        self.size = b.get_piece_size()
        piece = [b.id_to_piece(i).replace("▁", " ") for i in range(self.size)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.encode() for i, p in enumerate(piece)]
        spoken = [p for i, p in enumerate(piece) if not (b.is_byte(i) or b.is_control(i) or b.is_unknown(i))]
        cut = not any("\n" in p or SPANS_A_CUT.search(p) for p in spoken)
        self.cache = ChunkCache(self.align, cut)

    def align(self, texts: list[str]) -> Iterator[tuple | None]:
        """The fields of each non-empty text's ``Alignment``; None where the
        tokens' bytes are not those of the text."""
        # The model puts a blank in front. It stands for the text's own, or is cut off with a line feed.
        own = [t[0] == " " != t for t in texts]
        spans_b = self.b.encode([t[1:] if o else "\n" + t for t, o in zip(texts, own, strict=True)], return_type="proto")
        spans_a = self.a.encode_batch(texts, add_special_tokens=False)
        for text, a, b, o in zip(texts, spans_a, spans_b, own, strict=True):
            raw, a_ids, skip, shift = text.encode(), a.ids, 0 if o else 2, 1 if o else -1
            b_spans = [(p.id, p.end + shift) for p in b.pieces][skip:]
            b_ids, b_ends = zip(*b_spans, strict=True)
            a_parts, b_parts = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
            if b"".join(a_parts) != raw or b"".join(b_parts) != raw:
                yield None
                continue
            offsets = a.offsets
            a_ends = [end for _, end in offsets]
            if len(raw) > len(text):  # characters of several bytes, which tokens may split
                at = [0, *accumulate(len(c.encode()) for c in text)]
                starts = [start for start, _ in offsets[1:]] + [len(text)]
                a_ends = _byte_ends([at[end] if end <= start else 0 for end, start in zip(a_ends, starts, strict=True)], a_parts)
                b_ends = _byte_ends(b_ends, b_parts)
            yield self._linked(a_ids, a_ends, b_ids, b_ends)

    def _linked(self, a_ids: list[int], a_ends: list[int], b_ids: list[int], b_ends: list[int]) -> tuple:
        links, groups = [], []
        i = j = a_from = b_from = 0
        while i < len(a_ids):
            links.append(a_ids[i] * self.size + b_ids[j])
            a_end, b_end = a_ends[i], b_ends[j]
            i, j = i + (a_end <= b_end), j + (b_end <= a_end)
            if a_end == b_end:
                groups.append(f"{','.join(map(str, a_ids[a_from:i]))}|{','.join(map(str, b_ids[b_from:j]))}")
                a_from, b_from = i, j
        return len(a_ids), len(b_ids), len(groups), array("q", links).tobytes(), ";".join(groups)

    def documents(self, texts: list[str | None]) -> Iterator[Alignment]:
        """The alignment of each text with a blank in front. Texts that are null,
        empty or not spelled by their tokens have no tokens."""
        for parts in self.cache.of([" " + t if t else "" for t in texts]):
            if not parts or None in parts:
                yield Alignment(0, 0, 0, b"", "")
            else:
                a, b, groups, links, text = zip(*parts, strict=True)
                yield Alignment(sum(a), sum(b), sum(groups), b"".join(links), ";".join(text))


def _byte_ends(ends: list[int], parts: list[bytes]) -> list[int]:
    """Where each token ends: at its span's end or, if that doesn't lie behind
    the token before because a character is split, where its bytes end."""
    out, last = [], 0
    for end, part in zip(ends, parts, strict=True):
        last = end if end > last else last + len(part)
        out.append(last)
    return out


@lru_cache(maxsize=1)
def _aligner(a_json: bytes, b_model: bytes) -> Aligner:
    return Aligner(a_json, b_model)


def token_links(docs: DataFrame, a_file: str, b_file: str, doc_id: str = "doc_id", text: str = "text",
                with_groups: bool = False, bundle_links: int = BUNDLE_LINKS) -> DataFrame:
    """Each document's alignment, with a blank before its text: ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``groups_sha256`` ('' without tokens), the
    distinct ``links``, how many ``times`` each occurs, and the ``bundle`` that
    the document is dealt to. ``groups`` itself comes if asked for.

    A null, an empty text and one that its tokens don't spell have no tokens.
    Rows are kept as they are, also repeated ones."""
    with open(a_file, "rb") as a, open(b_file, "rb") as b:
        a_json, b_model = a.read(), b.read()
    kind = docs.schema[doc_id].dataType.simpleString()
    fields = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string(),
              "bundle": pa.int64(), "links": pa.list_(pa.int64()), "times": pa.list_(pa.int32())}
    schema = (f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
              "bundle bigint, links array<bigint>, times array<int>")
    if with_groups:
        fields["groups"], schema = pa.large_string(), schema + ", groups string"

    def run(batches):
        aligner, bundle, size = _aligner(a_json, b_model), TaskContext.get().partitionId() << 32, 0
        for rows in pieces(batches, text):
            out = []
            for x in aligner.documents(rows.column(text).to_pylist()):
                links, times = np.unique(np.frombuffer(x.links, "<i8"), return_counts=True)
                digest = hashlib.sha256(x.groups.encode()).hexdigest() if x.n_a else ""
                out.append((x.n_a, x.n_b, x.n_groups, len(x.links) // 8, digest, bundle, links, times, *[x.groups] * with_groups))
                size += 1 + len(links)
                if size > bundle_links:
                    bundle, size = bundle + 1, 0
            columns = [pa.array(list(c), t) for c, t in zip(zip(*out, strict=True), fields.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column(doc_id), *columns], names=["doc_id", *fields])

    return docs.select(doc_id, text).mapInArrow(run, schema)


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each bundle hold each link, batch by batch."""
    for rows in batches:
        bundle, links = rows.column("bundle").to_numpy(), rows.column("links")
        of = np.repeat(bundle, links.value_lengths().to_numpy())
        flat = links.flatten().to_numpy()
        for b in np.unique(bundle):
            link, n = np.unique(flat[of == b], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(link), b)), pa.array(link), pa.array(n)], names=["bundle", "link", "docs"])


def link_counts(held: DataFrame, size_b: int) -> DataFrame:
    """From ``held`` (``link``, ``docs``), for each link how many documents hold
    it, ``count``, and whether no other link of its first token has more, ``best``."""
    counts = held.groupBy("link").agg(F.sum("docs").alias("count")).withColumn("a", F.expr(f"link div {size_b}"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return counts.join(highest, "a").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))


def _scored(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """One bundle's documents with the sums over their links."""
    order = np.argsort(known := answers.column("link").to_numpy())
    links, times = docs.column("links").combine_chunks(), docs.column("times").combine_chunks()
    at = order[np.searchsorted(known, links.flatten().to_numpy(), sorter=order)] if len(known) else np.zeros(0, int)
    n, ends = times.flatten().to_numpy().astype(np.int64), np.r_[0, np.cumsum(links.value_lengths().to_numpy())]
    out = docs.drop_columns(["bundle", "links", "times"])
    for name, of_link in (("n_best", answers.column("best").to_numpy().astype(np.int64)), ("count_sum", answers.column("count").to_numpy())):
        sums = np.r_[0, np.cumsum(n * of_link[at])]
        out = out.append_column(name, pa.array(sums[ends[1:]] - sums[ends[:-1]]))
    return out


def with_link_scores(links: DataFrame, size_b: int) -> DataFrame:
    """Documents from ``token_links``, written out before, with ``count_sum``, the
    sum over their links of how many documents hold the link, and ``n_best``, how
    many of their links no other link of the same first token outdoes."""
    held = written(links.select("bundle", "links").mapInArrow(_held, "bundle bigint, link bigint, docs bigint")
                   .groupBy("bundle", "link").agg(F.sum("docs").alias("docs")), "links-held")
    answers = held.join(link_counts(held, size_b), "link").select("bundle", "link", "count", "best")
    kept = [f for f in links.schema if f.name not in ("bundle", "links", "times")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", n_best bigint, count_sum bigint"
    return links.groupBy("bundle").cogroup(answers.groupBy("bundle")).applyInArrow(_scored, schema)


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents aligned between a byte-level and a sentence-piece vocabulary,
    with what the corpus says of their links."""
    folder = os.environ["TOKENIZER_DIR"]
    a_file, b_file = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    size_b = sentencepiece.SentencePieceProcessor(model_file=b_file).get_piece_size()
    return with_link_scores(written(token_links(documents(spark, tables_dir), a_file, b_file), "token-links"), size_b)
