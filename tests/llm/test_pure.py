"""Functions that need no Spark session, against plain versions."""

import os
import random
import re
from collections import Counter

import numpy as np
import tiktoken

from hiregrid.llm import bpe, line_dedup, pii, quality, search, toxicity
from hiregrid.llm.jaccard_join import bitmap, folded, pack, shingle_sets, unpack

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = r"[^\x20\x09-\x0D]+"


def made_up_texts(letters: list[str], n: int, most: int) -> list[str]:
    """Made-up texts, corrupt on purpose: any sequence of the given letters."""
    rng = random.Random(1)
    return ["".join(rng.choices(letters, k=rng.randint(0, most))) for _ in range(n)]


def test_tokens_equal_those_of_tiktoken():
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = made_up_texts([*"'''strevlmd  \n\t 1½é漢😀!-\x1c\x85A\0"], 5000, 12) + ["", "ab" * 2000, " x" * 9000]
    for text, ids in zip(texts, bpe.Encoder(ranks).encode(texts), strict=True):
        assert ids.tolist() == reference.encode_ordinary(text), text


def test_an_encoder_remembers_a_bounded_number_of_pieces():
    encoder = bpe.Encoder({bytes([b]): b for b in range(256)})
    for part in range(25):
        text = " ".join(f"{n:x}".translate(str.maketrans("0123456789", "ghijklmnop")) for n in range(part * 20_000, (part + 1) * 20_000))
        assert next(encoder.encode([text])).tobytes()[::4] == text.encode()
        assert len(encoder.slots) < 400_000


def test_counts_equal_plain_ones():
    texts = made_up_texts([*"ab#  \n\tÉ"], 500, 60)
    for text, counts in zip(texts, quality.count_texts([t.encode() for t in texts]).tolist()):
        words = re.findall(WORD, text)
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert counts[:5] == [len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)),
                              len(covered)]


def test_shingles_and_bitmaps():
    texts = ["", "A b", "a B", "a b c d e f", "a b c d e a b c d e", " ".join(map(str, range(300)))]
    sets = list(shingle_sets([t.encode() for t in texts]))
    assert [len(s) for s in sets] == [0, 1, 1, 2, 5, 296]
    assert sets[1].tolist() == sets[2].tolist() and sets[3][0] in sets[4] or sets[3][1] in sets[4]
    assert all(unpack(pack(s)).tolist() == s.tolist() for s in sets)
    some = sets[5][:200]
    a, b = (np.frombuffer(folded(bitmap(s), 8), np.uint64) for s in (sets[5], some))
    assert np.bitwise_count(a ^ b).sum() <= 96


def test_search_skips_no_result():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-9, 9, (700, 6))  # small numbers: many ties
    row, found, scores = search.search_segment(np.arange(700), vectors, np.arange(0, 700, 50), vectors[::50], 5)
    for place, query in enumerate(range(0, 700, 50)):
        every = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(700), -every)) if i != query][:5]
        assert found[row == place].tolist() == best and scores[row == place].tolist() == every[best].tolist()


def test_passages_are_removed_wherever_they_stand():
    passage = ". ".join(f"made up words number {i} stand here" for i in range(12)) + ". "
    def cut(text):
        found = next(line_dedup.chunks([text.encode()]))
        return found, [text[a:b] for a, b in zip(found.begin, found.end)]

    shifted = "Another beginning. " + passage
    (found, parts), (moved, moved_parts) = cut(passage), cut(shifted)
    assert len(set(parts) & set(moved_parts)) >= len(parts) - 2
    assert len(set(found.hashes.tolist()) & set(moved.hashes.tolist())) >= len(parts) - 3
    assert " ".join(moved_parts) == shifted.strip()
    assert line_dedup.remove_passages(b"one two. three.", [(0, 9)]) == b"one two. three."
    assert line_dedup.remove_passages(b"a" + passage.encode() + b"b", [(1, 1 + len(passage))]) == b"ab"


def test_mathematical_letters_are_folded():
    assert toxicity.fold("\U0001D42F\U0001D456\U0001D4F5\U0001D4EE \U0001F600") == " vile   "


def test_lexicon_folds_disguised_words_and_heeds_exceptions():
    lexicon = toxicity.Lexicon({" vile": 5.0}, [" vile dei "], 10.0, -3.0)
    # Made-up disguises: a digit, a Cyrillic letter and full-width letters.
    scores = lexicon.scores(["so v1le", "so vіle", "so ＶＩＬＥ", "the vile dei of old", "devilry", ""])
    assert (scores[:3] > 0.5).all() and (scores[3:] < 0.5).all()


def test_votes_that_agree_are_trusted():
    counts = [((1, 1, 1, 1, 0), 50), ((-1, -1, 0, 0, -1), 50), ((1, 1, 0, 0, 0), 5)]
    likely = pii.estimate(counts)
    assert likely[0] > 0.9 > 0.1 > likely[1] and likely[2] > 0.5
