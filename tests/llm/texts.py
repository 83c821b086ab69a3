"""Made-up texts for the tests."""

from random import Random

SYLLABLES = "ka lo mi ren tu sa vel dor pin est ula qui bar nem oth".split()


def sentence_maker(seed: int):
    """A function that returns n random invented words as one text."""
    r = Random(seed)
    vocabulary = ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(3000)]
    return lambda n: " ".join(r.choices(vocabulary, k=n))
