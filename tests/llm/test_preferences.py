"""Preference formatting of chats made up for the test."""

from greenledger.llm.preferences import format_preferences


def test_prompt_and_masked_completions(spark):
    ask, good, bad, more = ("user", "Hi?"), ("assistant", "Hello!"), ("assistant", "No."), ("user", None)
    rows = [(1, [ask, good, more], [ask, bad]), (2, [ask, good], [ask, good]), (3, None, [ask]), (4, [], None), (5, [ask], [ask, good])]
    turns = "array<struct<role string, text string>>"
    got = {r.id: r for r in format_preferences(
        spark.createDataFrame(rows, f"id int, chosen {turns}, rejected {turns}").selectExpr("*", "7 prompt"), "[{role}]{text};").collect()}
    text = lambda pieces: "".join(p.text for p in pieces)
    learned = lambda pieces: [p.text for p in pieces if p.learned]
    assert [(got[i].prompt, text(got[i].chosen), text(got[i].rejected)) for i in range(1, 6)] == [
        ("[user]Hi?;", "[assistant]Hello!;[user];", "[assistant]No.;"), ("[user]Hi?;[assistant]Hello!;", "", ""),
        ("", "", "[user]Hi?;"), ("", "", ""), ("[user]Hi?;", "", "[assistant]Hello!;")]
    assert learned(got[1].chosen) == ["Hello!"] and learned(got[1].rejected) == ["No."] and learned(got[3].rejected) == []
    assert [got[i].prompt_turns for i in range(1, 6)] == [1, 2, 0, 0, 1]
