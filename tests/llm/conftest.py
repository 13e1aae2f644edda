import pytest

WORDS = ("stone river garden window letter market winter summer bridge forest silver candle "
         "paper cotton harbor meadow thunder lantern village mirror").split()


@pytest.fixture
def prose():
    """Made-up prose: the same seed gives the same text."""
    def write(seed: int, words: int = 60) -> str:
        found = []
        for i in range(words):
            seed = (seed * 1103515245 + 12345 + i) % 2**31
            found.append(WORDS[seed // 65536 % len(WORDS)] + ("s" if seed % 7 == 0 else ""))
        return " ".join(found)
    return write
