"""Small document tables made up for the tests, odd rows included."""

import random

WORDS = ["".join(p) for p in (a + b for a in ("ba", "ke", "li", "mo", "su", "ta", "vi") for b in ("den", "nor", "ra", "sil", "tu"))]


def sentence(seed: int, words: int) -> list[str]:
    source = random.Random(seed)
    return [source.choice(WORDS) + str(source.randrange(40)) for _ in range(words)]


def documents(spark):
    """Ids, texts and a column whose name operators may want to use for themselves."""
    long = sentence(1, 300)
    rows = [(i, " ".join(sentence(100 + i, 60))) for i in range(20)]
    rows += [(30, " ".join(long)), (31, " ".join(long)), (32, " ".join(long[:150] + ["changed"] + long[151:])),
             (33, "Before  it\n" + "\t".join(long[40:80]) + "\n after"), (34, " ".join(sentence(7, 25) * 3)),
             (40, None), (41, ""), (42, " \n\t "), (43, "word"), (44, "word"), (45, "WORD"), (46, "same " * 50), (None, "no id here")]
    return spark.createDataFrame([(i, t, "mine", i) for i, t in rows], "doc_id long, text string, score string, n_words long"), rows
