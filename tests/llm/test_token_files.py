import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from trendlake.llm import elias_fano
from trendlake.llm.token_files import TokenFile, read_token_files, write_token_files
from trendlake.llm.word_encoding import WORD_TOKENIZER, tokenizer_file


@pytest.mark.parametrize("count, largest", [(0, 1), (1, 1), (1, 10**12), (5000, 3), (5000, 10**9), (3000, 2**40), (700, 0)])
def test_coded_sequences(count, largest):
    values = np.sort(np.random.default_rng(count).integers(-5, largest + 1, count))
    data = elias_fano.encode(values)
    coded = elias_fano.Sequence(data)
    assert coded.values().tolist() == values.tolist()
    assert all(coded[i] == values[i] for i in range(0, count, 7))
    with pytest.raises(IndexError):
        coded[count]
    if count >= 3000:
        assert len(data) * 8 < count * (3.5 + np.log2(max(2, (largest + 6) / count)))


def test_round_trip(documents, texts, tmp_path):
    tokenizer = tokenizer_file(WORD_TOKENIZER)
    encode = Tokenizer.from_file(tokenizer).encode
    manifest = write_token_files(documents, str(tmp_path / "tokens"), tokenizer).cache()
    want, at = [], 0
    for i, text in sorted([*enumerate(texts), (7, texts[7])], key=lambda x: x[0]):
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        want.append((i, at, len(ids), ids))
        at += len(ids)
    got = sorted((x.doc_id, x.start, x.n_tokens, np.frombuffer(x.ids, "<u4").tolist()) for x in read_token_files(manifest).collect())
    assert got == want
    first = manifest.orderBy("shard").first()
    file = TokenFile(first.path)
    assert file.document(first.n_docs - 1).tolist() == want[first.n_docs - 1][3]
    file.close()


def test_documents_without_id_and_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([(5, "b"), (None, "a"), (-3, None)], "doc_id long, text string")
    manifest = write_token_files(docs, str(tmp_path / "some"), tokenizer_file(WORD_TOKENIZER))
    assert [x.doc_id for x in read_token_files(manifest).orderBy("start").collect()] == [None, -3, 5]
    none = write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer_file(WORD_TOKENIZER))
    assert read_token_files(none).count() == 0 and os.path.isdir(tmp_path / "none")
