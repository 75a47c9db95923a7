"""Piece encoding against the tokenizer library. The vocabulary comes from TOKENIZER_DIR."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vitrine.llm.piece_codec import decode_pieces, encode_pieces, read_model

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary folder")


def test_chunks_give_the_same_pieces_as_whole_texts(spark):
    rng = random.Random(8)
    alphabets = ["ab", "aeinrstlohe", "the ing", "  a.", "a\nb c漢é", "0123 "]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(1, 400))) for _ in range(60)]
    rows = [*enumerate([*texts, "", None])]
    model = read_model()
    encoded = encode_pieces(spark.createDataFrame(rows, "doc_id long, text string"), model, chunk=37)
    found = encoded.withColumn("decoded", decode_pieces(F.col("token_ids"), model)).collect()
    library = SentencePieceProcessor(model_proto=model)
    assert len(found) == len(rows)
    assert all(r.token_ids == (None if r.text is None else library.encode(r.text)) for r in found)
    assert all(r.decoded == r.text for r in found)
