import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from trendlake.llm.packing import Rounds, Schedule, pack_documents
from trendlake.llm.word_encoding import WORD_TOKENIZER, tokenizer_file


@pytest.mark.parametrize("seed", range(40))
def test_schedule_places_every_token_once(seed):
    r = np.random.default_rng(seed)
    totals = r.integers(0, int(r.choice([5, 300, 20_000])), int(r.integers(1, 8)))
    weights = totals if seed % 2 else r.random(len(totals)) * (r.random(len(totals)) > 0.2)
    plan, sequences = Schedule(totals, weights, 64), defaultdict(list)
    for queue, total in enumerate(totals.tolist()):
        if total:
            tokens, numbers, offsets = plan.segments(queue, 0, total)
            assert tokens[0] == 0 and (np.diff(tokens) > 0).all()
            for a, b, n, at in zip(tokens, [*tokens[1:], total], numbers, offsets):
                sequences[n].append((at, at + b - a))
    assert sorted(sequences) == list(range(len(sequences)))
    for stretches in sequences.values():
        stretches.sort()
        assert stretches[0][0] == 0 and all(a[1] == b[0] for a, b in zip(stretches, stretches[1:]))
        assert stretches[-1][1] in (1, 2, 4, 8, 16, 32, 64)


def test_round_trip_and_mixture(spark):
    r = random.Random(2)
    rows = [(i, "a " * r.randint(0, 60), r.choice(["big", "big", "big", "small", None])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    pieces = pack_documents(docs, tokenizer_file(WORD_TOKENIZER), size=256).collect()
    share, sequences = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for p in pieces:
        share[p.source] += p.length
        sequences[p.sequence_id][p.source] += p.length
    total = sum(share.values())
    for n in range(total // 256 - 3):
        assert all(abs(sequences[n][s] - 256 * share[s] / total) <= 3 for s in share)


def per_sequence(pieces, size):
    """Tokens of each source in each sequence, after checking that the pieces fill all places once."""
    sequences, places, documents = defaultdict(lambda: defaultdict(int)), defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id][p.source] += p.length
        places[p.sequence_id].append((p.offset, p.offset + p.length))
        documents[p.doc_id, p.doc_tokens].append((p.start, p.start + p.length))
    for end, stretches in [*((None, x) for x in places.values()), *((n, x) for (_, n), x in documents.items())]:
        stretches.sort()
        assert stretches[0][0] == 0 and all(a[1] == b[0] for a, b in zip(stretches, stretches[1:]))
        assert end is None or stretches[-1][1] == end
    return sequences


def test_every_one_of_many_sources_keeps_its_share(spark):
    rows = [(i, "a " * (i % 50 + 20), f"s{i % 90}") for i in range(2700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    pieces = pack_documents(docs, tokenizer_file(WORD_TOKENIZER), size=1024).collect()
    sequences, share = per_sequence(pieces, 1024), defaultdict(int)
    for p in pieces:
        share[p.source] += p.length
    total, given = sum(share.values()), defaultdict(int)
    for n in range(total // 1024 - 5):
        for s in share:
            given[s] += sequences[n][s]
            # The largest of up to 32 queues evens out the fractions of the others.
            assert abs(given[s] - 1024 * (n + 1) * share[s] / total) <= 32


def test_small_sources_with_a_target(spark):
    rows = [(i, "a " * 60, f"s{i % 80}") for i in range(2400)] + [(3000 + i, "a " * 30, f"t{i % 40}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    # The targets name small sources only, more of them than there are queues, and one large source; t0 ends first.
    targets = {"s1": 60.0, "t0": 20.0, "absent": 5.0} | {f"t{i}": 1.0 for i in range(1, 40)}
    sequences = per_sequence(pack_documents(docs, tokenizer_file(WORD_TOKENIZER), size=1024, targets=targets).collect(), 1024)
    weight = sum(w for s, w in targets.items() if s != "absent")
    # The largest of up to 32 queues evens out the fractions of the others.
    assert all(abs(sequences[0][s] - 1024 * w / weight) <= (32 if s == "s1" else 4) for s, w in targets.items() if s != "absent")
    assert set(sequences[0]) == set(targets) - {"absent"}


@pytest.mark.parametrize("seed", range(20))
def test_shared_queue_places_every_token_once(seed):
    r = np.random.default_rng(seed)
    totals, weights = r.integers(1, 400, 30), r.random(30) + 0.01
    rounds = Rounds(totals, weights, 20)
    plan = Schedule([3000, int(totals.sum()), 50], [weights.sum(), weights.sum(), 0], 64, 1, rounds, rounds.falls())
    taken = []
    for queue, source, total in [(0, 0, 3000), (2, 0, 50), *((1, i, n) for i, n in enumerate(totals.tolist()))]:
        for first, last in ((0, total // 3), (total // 3, total)):
            if last > first:
                tokens, numbers, offsets = plan.segments_of(queue, source, first, last)
                for a, b, n, at in zip(tokens, [*tokens[1:], last], numbers, offsets):
                    skipped = max(0, first - a)
                    taken += range(n * 64 + at + skipped, n * 64 + at + b - a)
    assert len(taken) == len(set(taken)) == 3050 + totals.sum()


def test_odd_documents(spark, documents, texts):
    tokenizer = tokenizer_file(WORD_TOKENIZER)
    encode = Tokenizer.from_file(tokenizer).encode
    parts = defaultdict(list)
    for p in pack_documents(documents.where("doc_id <> 7"), tokenizer).collect():
        parts[p.doc_id].append((p.start, bytes(p.ids)))
    got = {i: np.frombuffer(b"".join(x for _, x in sorted(p)), "<u4").tolist() for i, p in parts.items()}
    assert got == {i: [*encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts) if i != 7}
    assert pack_documents(documents.limit(0), tokenizer).count() == 0
