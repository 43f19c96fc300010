import numpy as np
import pytest
import xxhash

from trendlake.llm.near_duplicates import fingerprint, group_near_duplicates, links


def plain_fingerprint(text):
    """Each bit counted over all shingles, one by one."""
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, bits=3):
    """The least index that each value can reach over pairs within ``bits`` bits."""
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            root[i] = min(root[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= bits)
            root[i] = min(root[i], root[root[i]])
    return root


@pytest.mark.parametrize("block", [1024, 4])
def test_all_pairs_within_three_bits_are_connected(spark, block):
    r = np.random.default_rng(3)
    base = r.integers(0, 1 << 63, 12, dtype=np.uint64)
    values = {int(b) ^ sum(1 << int(x) for x in r.choice(64, r.integers(0, 5), replace=False)) for b in base for _ in range(15)}
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3, block).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for a, b in found)
    place = {v: i for i, v in enumerate(signed)}
    root = list(range(len(values)))
    for _ in values:
        for a, b in found:
            root[place[a]] = root[place[b]] = min(root[place[a]], root[place[b]])
    assert root == groups(values)


def test_odd_documents(documents, texts):
    rows = group_near_duplicates(documents).collect()
    values = [plain_fingerprint(t) for t in texts]
    assert [fingerprint((t or "").encode()) for t in texts] == values
    root = groups(values)
    assert sorted((x.doc_id, x.fingerprint % (1 << 64), x.component_id) for x in rows) == sorted(
        (i, values[i], root[i]) for i in [*range(len(texts)), 7]
    )
    assert root[1] == root[2] == 0 and root[11] == 8


def test_documents_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (None, "quite another text")], "doc_id long, text string")
    found = {(x.doc_id, x.component_id) for x in group_near_duplicates(docs).collect()}
    assert found == {(None, 4), (4, 4), (None, None)}
    assert group_near_duplicates(docs.limit(0)).count() == 0
