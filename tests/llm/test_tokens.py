"""Token ids, packing, round trips and piece counts against the tokenizers library."""

import gc
import json
import random
import weakref
import zlib

import numpy as np
import pytest

from linkscope.llm import byte_pairs, packing, token_ids, word_pieces
from linkscope.llm.inputs import tokenizer_file
from llm_rows import odd_documents

PARTS = ["a", "the", "ing", " ", "  ", "\n", "\t ", "'s", "12", "é", "漢字", "🙂", "!", "..", "\xa0", "́",
         "<|endoftext|>", "A", "ß", " w"]


def texts(seed, count, most=80):
    pick = random.Random(seed)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, most))) for _ in range(count)]


@pytest.mark.parametrize("name, drops_space", [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)])
def test_ids_equal_the_library(name, drops_space):
    definition = token_ids.read_definition(tokenizer_file(name))
    library = token_ids.load_tokenizer(definition)
    sample = texts(1, 800)
    got = token_ids.TextEncoder(definition, drops_space).encode(sample)
    for text, ids in zip(sample, got):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    for text in texts(2, 150, 300):
        assert token_ids.encode_long(library, text, leaf=12) == library.encode(text, add_special_tokens=False).ids


def test_an_encoder_goes_with_its_definition(spark):
    definition = spark.sparkContext.broadcast(token_ids.read_definition(tokenizer_file("word_bpe_49k.json")))
    first = weakref.ref(token_ids.encoder(definition, drops_space=True))
    assert token_ids.encoder(definition, drops_space=True) is first()
    del definition
    gc.collect()
    assert first() is None


def test_packing_places_every_piece_without_gaps(spark):
    rows = [None, "", "word " * 900, *texts(3, 120), "same text", "same text"]
    tokenizer = tokenizer_file("word_bpe_49k.json")
    library = token_ids.load_tokenizer(token_ids.read_definition(tokenizer))
    packed = packing.pack_documents(odd_documents(spark, rows), tokenizer, capacity=64).toPandas()
    found = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in packed.itertuples()}
    expected = {}
    for doc_id, text in enumerate(rows):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 64)):
            part = ids[at:at + 64]
            expected[doc_id, piece] = (at, len(part), zlib.crc32(part.tobytes()))
    assert found == expected
    packed = packed.sort_values(["sequence_id", "offset"])
    sizes = packed.groupby("sequence_id").length
    assert (sizes.cumsum() - packed.length == packed.offset).all()
    assert sizes.sum().max() <= 64
    assert sizes.ngroups <= 1.05 * packed.length.sum() / 64 + 1


def test_best_fit_takes_the_smallest_gap():
    lengths, ranks, sequences, offsets = packing.match_runs({7: 1, 6: 1, 3: 1, 4: 1}, 10)
    place = dict(zip(lengths.tolist(), zip(sequences.tolist(), offsets.tolist())))
    assert place == {7: (0, 0), 6: (1, 0), 4: (1, 6), 3: (0, 7)}


def test_round_trip_and_empty_table(spark):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    rows = [None, "", *texts(4, 60)]
    decoded = byte_pairs.decode(byte_pairs.encode(odd_documents(spark, rows), tokenizer), tokenizer).collect()
    assert {r.doc_id: r.text for r in decoded} == {i: t or "" for i, t in enumerate(rows)}
    assert byte_pairs.encode(odd_documents(spark, rows).where("false"), tokenizer).count() == 0
    assert packing.pack_documents(odd_documents(spark, rows).where("false"),
                                  tokenizer_file("word_bpe_49k.json")).count() == 0


def greedy_count(word, pieces):
    """Longest pieces from the left, the mark of the end on the last symbol; 1 if there is no way."""
    symbols, count = [*word[:-1], word[-1] + "</w>"], 0
    while symbols:
        size = next((n for n in range(len(symbols), 0, -1) if "".join(symbols[:n]) in pieces), 0)
        if not size:
            return 1
        symbols, count = symbols[size:], count + 1
    return count


def test_piece_counts_equal_greedy_matching():
    pieces = ["a", "b", "ab", "abc", "bcd", "d</w>", "c", "cd</w>", "b</w>", "a</w>"]
    automaton, pick = word_pieces.LongestMatch(pieces), random.Random(5)
    for _ in range(3000):
        word = "".join(pick.choices("abcd", k=pick.randint(1, 9)))
        assert automaton[word] == greedy_count(word, pieces), word


def test_the_vocabulary_cuts_every_word(spark):
    tokenizer = tokenizer_file("word_bpe_49k.json")
    pieces = json.loads(token_ids.read_definition(tokenizer))["model"]["vocab"]
    rows = [None, "", " \n", "hast", "Hast du Straßen", "我们今天去公园看花", "Ελληνικά слова", "a\x00b \x7f",
            *texts(6, 200)]
    counts = {r.doc_id: r for r in word_pieces.count_pieces(odd_documents(spark, rows), tokenizer).collect()}
    for doc_id, text in enumerate(rows):
        words = [w.encode().decode("latin-1").translate(token_ids.WRITTEN_BYTES)
                 for w in (text or "").lower().split()]
        assert counts[doc_id].n_words == len(words)
        assert counts[doc_id].n_pieces == sum(greedy_count(w, pieces) for w in words), text
    assert counts[3].n_pieces == 2 and counts[5].n_pieces > 9
