import re
from os.path import commonprefix
from random import Random

import pytest

from feedtide.llm.preferences import ChatTemplate, format_preferences
from tests.llm import texts

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
COMPACT_TEMPLATE = ChatTemplate("<", ">", "</>", "|")


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return texts.with_clashing_columns(
        spark.createDataFrame(rows[::-1] + rows[:9], TURN_SCHEMA)
    )


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [3, 512])
def test_preference_pairs_match_reference_rendering(spark, turns_per_part):
    rng = Random(0)

    # The chat turns are synthetic test data.
    def generate_turns(max_turns):
        roles = ["user", "assistant"]
        messages = ["", "Yes.", "Sí 🙂\nclaro", "long " * 2_000]
        turns = range(rng.randint(0, max_turns))
        return [(rng.choice(roles), rng.choice(messages)) for _ in turns]

    prefixes = {
        conv_id: [("system", "Be brief."), *generate_turns(8)] for conv_id in range(80)
    }
    sides = {
        side: {
            conv_id: prefix + generate_turns(7) for conv_id, prefix in prefixes.items()
        }
        for side in ("chosen", "rejected")
    }
    turn_dfs = [make_turns_df(spark, conversations) for conversations in sides.values()]
    formatted = format_preferences(*turn_dfs, turns_per_part=turns_per_part)
    assert not re.search(
        "Python|Arrow", formatted._jdf.queryExecution().executedPlan().toString()
    )
    rows = sorted(formatted.collect(), key=lambda row: row.part)

    for conv_id in prefixes:
        parts = [row for row in rows if row.conv_id == conv_id]
        prompt = commonprefix(
            [conversations[conv_id] for conversations in sides.values()]
        )
        assert "".join(part.prompt for part in parts) == render_chatml(prompt)
        assert sum(part.prompt_turns for part in parts) == len(prompt)
        for side, conversations in sides.items():
            completion = conversations[conv_id][len(prompt) :]
            assert "".join(part[side] for part in parts) == render_chatml(completion)
            loss_spans = [
                part[side][a:b] for part in parts for a, b in part[f"{side}_mask"]
            ]
            assert loss_spans == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]


def test_handles_nulls_ties_and_missing_sides(spark):
    # The chat turns are synthetic test data.
    shared = [(None, None, None, None), (None, 0, "user", "b"), (None, 0, "user", "a")]
    chosen_only = [(None, 1, "assistant", None), (1, 0, "user", "q")]
    chosen = spark.createDataFrame(shared + chosen_only, TURN_SCHEMA)
    rejected = spark.createDataFrame([*shared, (2, 5, "assistant", "no")], TURN_SCHEMA)
    actual = {
        row.conv_id: row[1:]
        for row in format_preferences(chosen, rejected, COMPACT_TEMPLATE).collect()
    }
    prompt = "<unknown></>|<user>a</>|<user>b</>|"
    assert actual == {
        None: (0, 3, prompt, "<assistant></>|", "", [(11, 14)], []),
        1: (0, 0, "", "<user>q</>|", "", [], []),
        2: (0, 0, "", "", "<assistant>no</>|", [], [(11, 16)]),
    }
    assert format_preferences(chosen.limit(0), rejected.limit(0)).isEmpty()
