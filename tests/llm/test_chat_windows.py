import random
from collections import defaultdict

from trendlake.llm.chat_windows import format_conversations, restore_conversations

TURNS = "conv_id long, turn long, role string, text string"


def made_up(seed, conversations=40):
    """Made-up turns, many with pieces of the template's own marks."""
    r = random.Random(seed)
    parts = ["a", "bb", "<|", "<\\|", "\\", "|>", "<|end|>", "<|text|>", " ", "é", "<", "|", "\n", "😀"]
    return [
        (c, i, "system" if i == 0 and c % 2 else r.choice(["user", "assistant", "<|text|>"]), "".join(r.choices(parts, k=r.randint(0, 40))))
        for c in range(conversations)
        for i in range(r.randint(1, 30))
    ]


def restored(windows):
    turns, learned = defaultdict(list), defaultdict(list)
    for x in sorted(restore_conversations(windows).collect(), key=lambda x: (x.conv_id, x.window)):
        turns[x.conv_id] += [(t.role, t.text) for t in x.turns]
        learned[x.conv_id] += x.learned
    return turns, learned


def test_round_trip_over_windows(spark):
    rows = made_up(3)
    windows = format_conversations(spark.createDataFrame(rows, TURNS).repartition(4), budget=200, history=50).cache()
    turns, learned = restored(windows)
    for c in turns:
        own = [(role, text) for conv, _, role, text in rows if conv == c]
        assert turns[c] == own and learned[c] == [text for role, text in own if role == "assistant"]
    shown = windows.collect()
    assert len(shown) > 100 and any(x.n_repeated > 1 for x in shown)
    for x in shown:
        if x.conv_id % 2:
            assert x.formatted.startswith("<|turn|>system<|text|>") and (x.window == 0 or x.n_repeated)
        assert x.n_tokens <= 200 or x.n_turns - x.n_repeated == 1


def test_odd_turns(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (1, 2, "assistant", None), (2, 0, "user", "word " * 30_000), (2, 1, "assistant", "ok"), (None, 0, "user", "x")]
    turns, learned = restored(format_conversations(spark.createDataFrame(rows, TURNS).where("conv_id IS NOT NULL")))
    assert turns[1] == [("user", "first"), ("", ""), ("", ""), ("assistant", "")] and learned[1] == [""]
    assert turns[2][0][1] == "word " * 30_000 and learned[2] == ["ok"]
    assert format_conversations(spark.createDataFrame(rows, TURNS)).count() == 4
    assert format_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_plan_has_no_python(spark):
    plan = format_conversations(spark.range(3).selectExpr("id AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
