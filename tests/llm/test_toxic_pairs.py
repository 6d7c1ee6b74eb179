"""What only pairs of terms tell.  The insult and the group are made up, as are all texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from epipanel.llm import toxicity


def test_an_insult_counts_only_next_to_a_group():
    draw = np.random.default_rng(9)
    texts, toxic = [], []
    for n in range(2400):
        words = [f"w{x}" for x in draw.integers(0, 300, 30)]
        insult, group = n % 2, n // 2 % 2
        words[5:5] = ["grumbolt"] * insult + ["zorblings"] * group
        texts.append(" ".join(words))
        toxic.append(float(insult and group))
    toxic = np.array(toxic)
    held = np.arange(len(toxic)) % 5 == 0
    some = lambda which: pa.array(np.array(texts, object)[which], pa.large_string())
    model = toxicity.train(some(~held), toxic[~held])
    right = lambda: ((model.score(some(held)) >= toxicity.TOXIC_FROM) == toxic[held]).mean()
    assert right() > 0.97
    model.weights["factors"][:] = 0
    assert right() < 0.9
