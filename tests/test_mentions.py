"""Titles named in texts, on rows made up for the test."""

from trailvec.operators.mentions import unlinked_mentions


def test_which_mentions_count(spark):
    titles = [("Q1", "en", "Battle_of_Hast"), ("Q2", "en", "Hast"), ("Q3", "en", "of"), ("Q4", "en", "C++"), ("Q5", "en", "!?"), ("Q6", "de", "Hast"),
              ("Q7", "en", "Caf\u00e9"), ("Q8", "en", "İzmir"), ("Q9", "en", "ΟΔΟΣ"), ("Q10", "en", "Hast_(town)"), ("Q11", "en", "battle")]
    texts = [("Q2", "en", "İİ the BATTLE of hast. Hasty, c++! Cafe\u0301 Caf\u00e92 CAF\u00c9 !?"), ("Q1", "en", "in İZMIR, izmir; οδοσ and hast (town) of"),
             ("Q20", "en", ""), ("Q21", "en", None), (None, "en", "Hast"), ("Q6", "de", "Hast"), ("Q22", "de", "xHast Hast-Hast")]
    links = [("Q2", "Q3"), ("Q2", "Q3"), ("Q11", "Q2"), ("Q1", "Q2")]
    found = unlinked_mentions(spark.createDataFrame(texts, "token string, lang string, text string"),
                              spark.createDataFrame(titles, "id string, lang string, title string"),
                              spark.createDataFrame(links, "source string, target string"))
    assert {tuple(r) for r in found.collect()} == {
        ("Q2", "en", "Q1", "BATTLE of hast"), ("Q2", "en", "Q4", "c++"), ("Q2", "en", "Q11", "BATTLE"), ("Q2", "en", "Q7", "CAF\u00c9"),
        ("Q1", "en", "Q8", "İZMIR"), ("Q1", "en", "Q9", "οδοσ"), ("Q1", "en", "Q10", "hast (town)"), ("Q1", "en", "Q3", "of"),
        ("Q22", "de", "Q6", "Hast")}


def test_the_earliest_then_the_longest_piece_is_the_anchor(spark):
    titles = [("Q1", "en", "Red"), ("Q1", "en", "Red_Sea"), ("Q1", "en", "Sea")]
    found = unlinked_mentions(spark.createDataFrame([("Q2", "en", "A red sea, Red")], "token string, lang string, text string"),
                              spark.createDataFrame(titles, "id string, lang string, title string"),
                              spark.createDataFrame([], "source string, target string"))
    assert [tuple(r) for r in found.collect()] == [("Q2", "en", "Q1", "red sea")]
