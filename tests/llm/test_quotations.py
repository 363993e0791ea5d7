from skusync.llm.quotations import link_replies, split_quotes


def test_split_quotes():
    # An invented mail.
    assert split_quotes("Yes.\nOn Monday, Ann wrote:\n> Really?\n> > It rains.\n>> Hard.\n\nBye") == {0: "Yes.\n\nBye", 1: "Really?", 2: "It rains.\nHard."}
    assert split_quotes("") == {0: ""}


def test_replies_are_linked(spark):
    # Invented messages.
    rows = [(1, "user", "It rains."), (2, "assistant", "Really?\n> it  RAINS."), (3, "user", "Yes.\n> Really?\n> > It rains."),
            (4, "user", "Thanks\n> Yes.\n> > Really?"), (5, "user", "It snows.\n\nA lot."), (6, "assistant", "Where?\n> A lot."),
            (7, "user", "It rains."), (8, "user", "Lost\n> never sent"), (9, None, None), (10, "user", "Later\n> Later"), (None, "user", "No id")]
    found = link_replies(spark.createDataFrame([(*r, 0) for r in rows], "message_id long, role string, text string, node long")).collect()
    assert sorted((r.message_id, r.conversation_id, r.turn, r.parent_id, r.text) for r in found) == [
        (1, 1, 0, None, "It rains."), (2, 1, 1, 1, "Really?"), (3, 1, 2, 2, "Yes."), (4, 1, 3, 3, "Thanks"), (5, 5, 0, None, "It snows.\n\nA lot."),
        (6, 5, 1, 5, "Where?"), (7, 1, 0, None, "It rains."), (8, 8, 0, None, "Lost"), (9, 9, 0, None, ""), (10, 10, 0, None, "Later")]
    assert link_replies(spark.createDataFrame([], "message_id long, role string, text string")).count() == 0


def test_equal_exchanges_stay_in_their_conversations(spark):
    # Invented messages.
    rows = [(base + i, "user", "\n".join("> " * n + t for n, t in enumerate(reversed(turns[:i + 1]))))
            for base, turns in ((10, ["Rain?", "Yes.", "Thanks", "Bye"]), (20, ["Snow?", "Yes.", "Thanks", "Bye"])) for i in range(4)]
    found = link_replies(spark.createDataFrame(rows, "message_id long, role string, text string")).collect()
    assert sorted((r.message_id, r.conversation_id, r.turn, r.parent_id) for r in found) == [
        (base + i, base, i, base + i - 1 if i else None) for base in (10, 20) for i in range(4)]
