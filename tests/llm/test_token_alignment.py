"""Alignment of two tokenizers against marking every byte with its tokens."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from nimbuslake.llm.token_alignment import byte_level_alphabet, token_links, with_link_scores
from nimbuslake.sources.storage import new_work_dir

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Texts made up for the test: split characters, characters unknown to one side, a mark that stands for a blank.
TEXTS = [None, "", " ", "the quick brown fox", "the  quick, brown.fox\n\tjumps ", "漢字 é😀 naïve-café ꙮ", "one▁mark", "r\r\nn\xa0x",
         "<|endoftext|> and </s> <0x41>", "don't.Stop;me()", "the quick brown fox", "the end", "thetninat laanenen. " * 120_000]


def by_hand(texts):
    a = Tokenizer.from_file(A)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=B)
    alphabet, found = byte_level_alphabet(), []
    for text in texts:
        found.append(None)
        if not text:
            continue
        encoded, second = a.encode(" " + text, add_special_tokens=False), b.encode(text)
        first, parts = encoded.ids, [bytes(alphabet[c] for c in t) for t in encoded.tokens]
        pieces = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in second]
        if not b"".join(parts) == b"".join(pieces) == (" " + text).encode():
            continue
        owner = list(zip([k for k, p in enumerate(parts) for _ in p], [k for k, p in enumerate(pieces) for _ in p]))
        cuts = [k for k in range(1, len(owner)) if owner[k][0] != owner[k - 1][0] and owner[k][1] != owner[k - 1][1]]
        groups = []
        for x, y in zip([0, *cuts], [*cuts, len(owner)]):
            sides = (dict.fromkeys(o[side] for o in owner[x:y]) for side in (0, 1))
            groups.append("|".join(",".join(str(ids[k]) for k in side) for ids, side in zip((first, second), sides)))
        links = [(first[i], second[j]) for i, j in dict.fromkeys(owner)]
        found[-1] = (len(parts), len(pieces), ";".join(groups), links)
    count = Counter(link for f in found if f for link in set(f[3]))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    for f in found:
        if f:
            n_a, n_b, groups, links = f
            yield (n_a, n_b, groups.count(";") + 1, len(links), sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links),
                   hashlib.sha256(groups.encode()).hexdigest(), groups)
        else:
            yield (0, 0, 0, 0, 0, 0, "", "")


def test_alignment_and_counts(spark):
    docs = spark.createDataFrame([(k, t, -1) for k, t in enumerate(TEXTS)], "doc_id BIGINT, text STRING, links INT").repartition(3)
    expected = list(by_hand(TEXTS))
    size = sentencepiece.SentencePieceProcessor(model_file=B).get_piece_size()
    for bundle_links in (10, 1_000_000):  # some documents to a bundle, and all
        path = new_work_dir(spark, "links")
        token_links(docs, A, B, with_groups=True, bundle_links=bundle_links).write.parquet(path)
        got = with_link_scores(spark.read.parquet(path), size).orderBy("doc_id").collect()
        columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups"]
        assert [tuple(r[c] for c in columns) for r in got] == expected


def test_no_documents(spark):
    links = token_links(spark.createDataFrame([], "doc_id BIGINT, text STRING"), A, B)
    assert with_link_scores(links, 32_000).count() == 0
