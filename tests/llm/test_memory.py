from pathlib import Path

from martlet.llm.memory import gives_back


def _megabytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 >> 20


def test_memory_returns_to_the_system():
    kept = []

    @gives_back
    def work(batches):
        held = [bytes([1]) * 10_000 for _ in range(30_000)]
        kept.append(bytes([1]) * 10_000)
        yield from batches
        assert len(held) == 30_000

    before = _megabytes()
    assert list(work([1, 2])) == [1, 2]
    assert _megabytes() - before < 60
