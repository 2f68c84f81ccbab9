import pytest

SENTENCES = [f"Line {i} tells a story of its own about topic number {i * 37}." for i in range(40)]


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with odd rows, and columns named like ones that jobs use inside."""

    def make(rows, kinds="doc_id long, text string"):
        names = ("size", "signature", "version", "task", "score", "lines_removed")
        extra = ", ".join(f"{x} string" for x in names)
        return spark.createDataFrame([(*r, *names) for r in rows], f"{kinds}, {extra}")

    return make


@pytest.fixture(scope="session")
def odd_rows():
    story = "\n".join(SENTENCES[:8])
    return [
        (1, story),
        (2, story),
        (2, story),
        (3, None),
        (4, ""),
        (5, " \t\n"),
        (6, "One"),
        (None, story),
        (7, "word " * 300_000),
        (8, "İstanbul ñandú \x00 \U0001f642 a b"),
    ]
