"""Token ids of whole batches against the tokenizer's own, text by text."""

import os
import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lakeport.llm import tokens

PARTS = ["a", "b's", "word", " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", "\x0b", "\x85", "é", "漢字", "<|endoftext|>",
         "<|endof", "1234", "...", "'ll", "🙂", " ", "x" * 40]


def check(seed):
    rng, path = random.Random(seed), tokens.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    for _ in range(60):
        texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(12))) for _ in range(rng.randrange(40))]
        texts += ["a  b\n\t\nc", None, ""]
        ids, sizes = tokens.token_ids(pa.array(texts, pa.string()), path)
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [
            tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ids_equal_the_tokenizers_own(monkeypatch):
    check(0)
    monkeypatch.setattr(tokens, "KNOWN_BYTES", 5000)
    check(1)


def test_ids_do_not_depend_on_the_order_of_sets():
    for seed in "1234":
        subprocess.run([sys.executable, "-c", f"from tests.llm.test_tokens import check; check({seed})"], check=True,
                       env=os.environ | {"PYTHONHASHSEED": seed})
