import hashlib
import math
import time

import pytest

from tests.llm.rows import DOCS, ODD_DOCS, odd_docs
from vitrine.llm import jobs, segmentation
from vitrine.llm.segmentation import Segmenter, edited
from vitrine.session import new_work_dir


@pytest.fixture(scope="module")
def lattice():
    return Segmenter(segmentation.model_bytes())


def all_segmentations(lattice, text):
    """Scores and ids of every way to cut ``text`` into pieces, best first."""
    ways = {0: [(0.0, [])]}
    for end in range(1, len(text) + 1):
        ways[end] = []
        for start in range(end):
            piece = text[start:end]
            if piece in lattice.edges:
                score = lattice.edges[piece][1]
            elif len(piece) == 1:
                score = lattice.unknown_score
            else:
                continue
            ways[end] += [(before + score, ids + lattice._ids(piece)) for before, ids in ways[start]]
    return sorted(ways[len(text)], key=lambda way: -way[0])


@pytest.mark.parametrize("text", ["the cat, a hat", "re-open", "x\n\ty", "\U0001f642ok", "a  b", "Naïve", "------", "=-=-=-="])
def test_best_segmentations_equal_brute_force(lattice, text):
    ids, score, alternatives = lattice.nbest(text, 6)
    ways = all_segmentations(lattice, " " + text)
    found = [(score, ids.tolist())] + [(score - loss, edited(ids, edits)) for loss, edits in alternatives]
    assert len(found) == min(6, len(ways))
    assert len({tuple(i) for _, i in found}) == len(found)
    for (got, own), (want, _) in zip(found, ways):
        assert math.isclose(got, want)
        assert any(math.isclose(got, s) and own == i for s, i in ways)


@pytest.mark.parametrize("text", ["-" * 16_000, " " * 16_000, "é" * 16_000, "ab" * 200_000])
def test_long_runs_take_no_longer_than_other_texts(lattice, text):
    start = time.process_time()
    ids, _, alternatives = lattice.nbest(text, 4)
    assert lattice.decode(ids) == text and alternatives
    assert all(lattice.decode(edited(ids, edits)) == text for _, edits in alternatives)
    assert time.process_time() - start < 20


def test_documents_round_trip(spark):
    model = segmentation.model_bytes()
    encoded = segmentation.encode_documents(odd_docs(spark), model)
    back = segmentation.decode_documents(encoded, model).collect()
    assert sorted((r.doc_id or 0, r.text) for r in back) == sorted((i or 0, t or "") for i, t in ODD_DOCS)
    assert segmentation.encode_documents(odd_docs(spark).limit(0), model).count() == 0


def test_segmented_documents_decode_to_their_text(spark):
    folder = new_work_dir(spark, "segmentation-test")
    odd_docs(spark).write.parquet(f"{folder}/documents.parquet")
    got = jobs.nbest_segmentations(spark, folder).collect()
    want = [(i or 0, hashlib.md5((t or "").encode()).hexdigest()) for i, t in ODD_DOCS]
    assert sorted((r.doc_id or 0, r.decoded_md5) for r in got) == sorted(want)


def test_ids_decode_with_the_tokenizer_library(lattice):
    from sentencepiece import SentencePieceProcessor

    text = "Copper market,  under\nthe window ½ \U0001f642"
    assert SentencePieceProcessor(model_proto=segmentation.model_bytes()).decode(lattice.nbest(text)[0].tolist()) == text


def test_merged_ids_are_the_tokenizers_own(spark, lattice):
    docs = odd_docs(spark).unionByName(spark.createDataFrame([(12, "-" * 16_000)], DOCS), allowMissingColumns=True)
    rows = segmentation.encode_documents(docs, segmentation.model_bytes(), merged=True).collect()
    texts = [t or "" for _, t in ODD_DOCS] + ["-" * 16_000]
    assert sorted(r.merged_ids for r in rows) == sorted(lattice.pieces.encode(texts))
    assert sorted(lattice.pieces.decode(r.merged_ids) for r in rows) == sorted(texts)
