import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from carteira.llm import packing
from odd_documents import empty_documents, odd_documents, odd_rows

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TRICKY = "It's DON'T 'll x_y a1b22 É́ ǅ İstanbul naïve… <|endoftext|> ½ ª µ ÿÿ ß,- \u00a0\u2003ﬀ 漢字 e\u0301 \x1c z"


def test_ids_equal_the_tokenizers_own():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    with open(VOCABULARY, encoding="utf-8") as file:
        encode = packing.text_encoder(file.read())
    for text in [TRICKY, *(r[1] or "" for r in odd_rows())]:
        assert encode(text.encode()) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_every_piece_has_its_place(spark):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = []
    for row in odd_rows():
        ids = np.array(tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1], "<u4")
        expected += [(row[0], k // 512, k, len(ids[k : k + 512]), zlib.crc32(ids[k : k + 512].tobytes())) for k in range(0, len(ids), 512)]
    got = packing.pack_documents(odd_documents(spark), VOCABULARY, capacity=512, rows_per_range=50).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(expected, key=str)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 512
    assert packing.pack_documents(empty_documents(spark), VOCABULARY).count() == 0


def test_plan_is_as_good_as_best_fit_piece_by_piece():
    rng = random.Random(5)
    counts = {length: rng.randint(1, 60) for length in rng.sample(range(1, 101), 60)}
    rooms = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [r for r in rooms if r >= length]
            room = min(fits) if fits else 100
            if fits:
                rooms.remove(room)
            rooms.append(room - length)
    plan = packing.plan_slots(counts, 100)
    last = max(first + (min(counts[length], 10**9) - 1 - rank) // each for length, rank, each, first, _ in plan if rank == 0)
    assert last + 1 >= len(rooms) * 0.5 and len(plan) < 60 * 20
    filled = defaultdict(int)
    for i, (length, rank, each, first, offset) in enumerate(plan):
        end = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else counts[length]
        for k in range(end - rank):
            filled[first + k // each] += length
    assert len(filled) == len(rooms) and max(filled.values()) <= 100
