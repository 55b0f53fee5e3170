"""Preference formatting and decontamination, which run as Spark expressions only."""

from tests.llm.samples import frame, odd, phrase, rng
from trendlens.llm.decontaminate import find_overlaps
from trendlens.llm.preferences import format_preferences

TURNS = "conv_id long, turn long, role string, text string, extra int"


def test_preferences_share_a_prompt(spark):
    # Made-up chat turns.
    shared = [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")]
    cases = {
        1: (shared + [("user", "Why?"), ("assistant", "So.")], shared + [("user", "Why?"), ("assistant", "No."), ("user", "Hm")], 4),
        2: (shared, shared, 3),
        3: (shared[:2], shared, 2),
        4: ([("user", None), ("assistant", "a")], [("user", None), (None, "a")], 1),
        5: ([("user", "x")], [("user", "y")], 0),
    }
    sides = [spark.createDataFrame([(i, k, *t, 0) for i, case in cases.items() for k, t in enumerate(case[side])]
                                   + [(None, 0, "user", "x", 0), (90 + side, 0, "user", "alone", 0)], TURNS) for side in (0, 1)]
    sides[0] = sides[0].union(sides[0].limit(3))  # repeated rows
    got = {r["conv_id"]: r for r in format_preferences(*sides).collect()}
    render = lambda turns: "".join(f"<|im_start|>{r or ''}\n{t or ''}<|im_end|>\n" for r, t in turns)
    assert set(got) == set(cases)
    for i, (good, bad, same) in cases.items():
        row = got[i]
        assert row["shared_turns"] == same and row["prompt"] == render(good[:same])
        for side, turns in (("chosen", good), ("rejected", bad)):
            assert "".join(s["text"] for s in row[side]) == render(turns[same:])
            assert [s["text"] for s in row[side] if s["train"]] == [f"{t or ''}<|im_end|>\n" for r, t in turns[same:] if r == "assistant"]
    assert format_preferences(sides[0].where("false"), sides[1]).count() == 0


def test_overlaps_survive_replaced_words(spark):
    r = rng()
    items = [phrase(r, 35, 5000) for _ in range(20)] + ["short item", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts, want = [], set()
    for i, item in enumerate(items[:20]):
        parts = item.split()
        for k in range(7, 35, 12):
            parts[k] = "other"  # one word in twelve is replaced
        texts += [f"{phrase(r, 50)} {item.upper().replace(' ', ', ')} {phrase(r, 9)}", phrase(r, 20) + " " + " ".join(parts),
                  phrase(r, 300, 5000), phrase(r, 20) + " " + " ".join(item.split()[:9])]
        want |= {(4 * i, i), (4 * i + 1, i)}
    got = find_overlaps(frame(spark, texts), benchmark).collect()
    assert {(row["doc_id"], row["item_id"]) for row in got} == want
    whole = {row["doc_id"]: row for row in got if row["doc_id"] % 4 == 0}
    assert all(row["matched_words"] == row["item_words"] == 35 for row in whole.values())
    assert find_overlaps(odd(spark), benchmark).count() == 0
    assert find_overlaps(frame(spark, texts), benchmark.where("false")).count() == 0
    assert find_overlaps(frame(spark, texts).where("false"), benchmark).count() == 0


def test_overlaps_of_short_unspaced_and_long_items(spark):
    r = rng(2)
    long = phrase(r, 200, 10**6).split()
    items = ["Osmium", "red kite rising", "seven small boats left the harbour today", "今日は天気がいいから散歩しましょう", " ".join(long)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{phrase(r, 20)} {item} {phrase(r, 20)}" for item in items[:3]]
    texts += ["彼は言った今日は天気がいいから散歩しましょうと", phrase(r, 20) + " " + " ".join(long[50:90]),
              "red kite falling, seven small cars, 今日は雨", " ".join(long[50:70])]
    got = {(row["doc_id"], row["item_id"]): row["matched_words"] for row in find_overlaps(frame(spark, texts), benchmark).collect()}
    assert got == {(0, 0): 1, (1, 1): 3, (2, 2): 7, (3, 3): 17, (4, 4): 40}
