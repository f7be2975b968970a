"""Preference pairs for training: one shared prompt and two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "<|{role}|>\n{text}<|end|>\n"


def format_preferences(pairs: DataFrame, template: str = TURN, learned_role: str = "assistant") -> DataFrame:
    """Render `pairs` with `chosen` and `rejected`, arrays of turns (role, text), for preference training.

    The longest run of turns that both conversations begin with is rendered once, as `prompt`. What follows
    becomes `chosen` and `rejected`: arrays of pieces (text, learned), where only the texts of
    `learned_role` are learned and all else, such as role marks and later user turns, is masked.

    Null texts and roles count as empty, a null conversation as one without turns. If one conversation begins
    with the whole other one, or both are equal, the completion without further turns is empty. `prompt_turns`
    is the number of shared turns. All other columns pass through; one named prompt or prompt_turns is replaced.
    """
    head, middle, tail = _template_parts(template)
    none = F.expr("cast(array() as array<struct<role string, text string>>)")
    clean = lambda turns: F.transform(F.coalesce(turns, none), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))

    def pieces(turns: Column) -> Column:
        return F.flatten(F.transform(turns, lambda t: F.array(
            F.struct(F.concat(F.lit(head), t["role"], F.lit(middle)).alias("text"), F.lit(False).alias("learned")),
            F.struct(t["text"].alias("text"), (t["role"] == learned_role).alias("learned")),
            F.struct(F.lit(tail).alias("text"), F.lit(False).alias("learned")))))

    def after(turns: str) -> Column:
        return pieces(F.slice(turns, F.col("prompt_turns") + 1, F.size(turns)))

    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(a == b, F.lit(False)))
    differs = F.array_position(same, False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.least(F.size("chosen"), F.size("rejected"))).cast("int")
    return (pairs.withColumns({"chosen": clean(F.col("chosen")), "rejected": clean(F.col("rejected"))})
            .withColumn("prompt_turns", shared)
            .withColumn("prompt", F.array_join(F.transform(pieces(F.slice("chosen", 1, F.col("prompt_turns"))), lambda p: p["text"]), ""))
            .withColumns({"chosen": after("chosen"), "rejected": after("rejected")}))


def _template_parts(template: str) -> tuple[str, str, str]:
    head, rest = template.split("{role}")
    middle, tail = rest.split("{text}")
    return head, middle, tail
