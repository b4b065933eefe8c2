"""Corpus operators against brute force, round trips and held-out rows, odd rows included."""

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from vaultweave.llm import (
    chat,
    decontaminate,
    language_id,
    licenses,
    line_rules,
    near_copies,
    pieces,
    quality_model,
    repeats,
    token_store,
)
from vaultweave.llm.license_texts import HEADERS, TEXTS
from vaultweave.llm.words import blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base, passage = _prose(1, 300), _prose(2, 60)
    near = base.split()
    near[50] = near[150] = "changed"
    rows = [base, base, " ".join(near), base.upper(), passage + " " + _prose(3, 80), _prose(4, 90) + "\n" + passage, _prose(5, 2000)]
    rows += [None, "", " \n\t", "one", "One", "two words", "a" * 1000, "ab" * 300, "x" * 199, "y" * 200, "é" * 150, "la " * 400]
    rows += [" ".join(base.split()[k:]) for k in (10, 40, 90)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like those that the operators use inside.
    rows = [(k, t, "x", k) for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, start int").repartition(3)


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies(docs, texts):
    sets, parent = {k: _shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    root = lambda k: k if parent[k] == k else root(parent[k])
    for a in sets:
        for b in range(a):
            both, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if union and 100 * both >= 80 * union:
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    got = {r[0]: (r[1], r[2]) for r in near_copies.near_copies(docs).collect()}
    assert got == {k: (len(sets[k]), root(k)) for k in texts}


@pytest.mark.parametrize("size", [9, 45, 90, 171, 450, 900, 1800])
def test_sets_at_the_limit_share_a_block(size):
    """Pairs of the least similarity that counts, at several sizes: all but very few must meet in a block."""
    rng, missed, pairs = np.random.default_rng(size), 0, 2000
    shared = -(-80 * 2 * size // 180)
    for _ in range(pairs):
        both = rng.integers(0, 2**64, shared, dtype=np.uint64)
        left, right = (np.sort(np.append(both, rng.integers(0, 2**64, size - shared, dtype=np.uint64))) for _ in range(2))
        missed += not np.isin(near_copies.block_keys(left), near_copies.block_keys(right)).any()
    assert missed == 0


def test_repeated_passages(docs, texts):
    raw, seen = {k: (t or "").encode() for k, t in texts.items()}, Counter()
    for t in raw.values():
        seen.update(t[i : i + 200] for i in range(len(t) - 199))
    got = {r.doc_id: r.repeats for r in repeats.remove_repeats(docs).collect()}
    for k, t in raw.items():
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        assert (len(t), sum(gone), len(re.findall(b"\1+", gone)), kept) == tuple(got[k]), k


def test_line_rules(docs, texts):
    got = {r.doc_id: r.rating for r in line_rules.rate(docs).collect()}
    for k, t in texts.items():
        words, places = WORD.findall(t or ""), defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i : i + 5])].append(i)
        repeated = {i + j for p in places.values() if len(p) > 1 for i in p for j in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert (got[k].n_words, got[k].n_repeat_words, got[k].base_failed) == (len(words), len(repeated), failed)
        assert got[k].word_chars == sum(map(len, words))
        lines = [line for line in (t or "").split("\n") if WORD.search(line)]
        assert got[k].n_symbols == len(re.findall(r"[#*$%&|<>]", t or "")) and got[k].n_dup_lines == len(lines) - len(set(lines))


def test_faulty_lines_are_removed(spark):
    good = "Plain words make up this line and say something useful to the reader."
    menu = "Home | News | Sport | Contact | About"
    rows = spark.createDataFrame([(1, f"{good}\n{menu}\n{good[::-1]}"), (2, f"{menu}\n{menu}x\nshort line here")], "doc_id long, text string")
    got = {r.doc_id: r.rating for r in line_rules.rate(rows).collect()}
    assert got[1].kept and got[1].cleaned == f"{good}\n{good[::-1]}"
    assert not got[2].kept


def test_template_lines_go_and_prose_about_them_stays(spark):
    prose = _prose(21, 150) + " our privacy policy and terms of use " + _prose(22, 150)
    notes = "Copyright (c) 2021 Example Press. All rights reserved.\n12 comments\nPage 2 of 9\nRead more »"
    about = "Copyright law changed in 1976.\nThere are 12 comments on page 2."
    rows = [(1, prose), (2, f"{prose}\n{notes}\n{about}"), (3, notes), (4, "a # b\na # b\n \n" + prose)]
    got = {r.doc_id: r.rating for r in line_rules.rate(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept and got[1].cleaned == prose
    assert got[2].kept and got[2].cleaned == f"{prose}\n{about}"
    assert not got[3].kept
    assert (got[4].n_symbols, got[4].n_dup_lines) == (2, 1)


def test_long_runs_and_parts_of_texts(spark):
    """Runs of one or a few characters give few phrases, and cutting a long text into parts changes nothing."""
    for text in ("a" * 100_000, "abc" * 50_000):
        block = next(iter(blocks(pa.array([text]))))
        assert len(repeats.phrases(block)[0]) < 10
    size, passage = repeats.PART, _prose(32, 120)
    texts = ["z" * (size + 5000), "z" * 200, _prose(31, 50) + passage + "ab" * (size // 2) + passage, "ab" * 100 + "-" + _prose(33, 99)]
    got = {r.doc_id: r.repeats for r in repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert (got[0].n_removed, got[0].n_spans, got[0].kept) == (size + 5000, 1, b"")
    assert got[1].kept == b""
    assert bytes(got[2].kept).decode() == _prose(31, 50) and got[2].n_spans == 1
    assert bytes(got[3].kept).decode() == "-" + _prose(33, 99)


def test_token_store(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, first = Tokenizer.from_file(path), 0
    store = token_store.write_store(docs, f"file://{tmp_path}", path)
    got = sorted(tuple(r) for r in token_store.read_store(spark, store).collect())
    for (k, t), row in zip(sorted(texts.items()), got, strict=True):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert row == (k, first, len(ids), zlib.crc32(ids.tobytes()))
        assert (token_store.open_store(f"file://{tmp_path}").find(k) == ids).all()
        first += len(ids)
    assert store == token_store.open_store(f"file://{tmp_path}")
    assert store.find(-1) is None and store.find(len(texts)) is None


def test_token_store_with_gaps_and_without_rows(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = spark.createDataFrame([(3, "a b"), (3, "later"), (70, None), (None, "lost"), (900, "c")], "doc_id long, text string")
    store = token_store.write_store(rows, f"file://{tmp_path}/some", path)
    assert [store.find(k) is None for k in (2, 3, 4, 70, 71, 900, 901)] == [True, False, True, False, True, False, True]
    assert token_store.read_store(spark, store).count() == 4
    store = token_store.write_store(rows.limit(0), f"file://{tmp_path}/none", path)
    assert store.find(3) is None and token_store.read_store(spark, store).count() == 0


def _encoded(encoder, texts):
    found = []
    for raw, counts in encoder.encode(pa.array(texts), 2):
        found += np.split(np.frombuffer(raw, dtype=f"<u{np.dtype(encoder.type).itemsize}"), np.cumsum(counts)[:-1])
    return [ids.tolist() for ids in found]


def test_words_are_encoded_once_whatever_case_and_signs():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        encoder = token_store.WordEncoder(f.read())
    _encoded(encoder, ["Meadow meadow, (MEADOW) meadow.", "meadow, Meadow7"])
    assert set(encoder.known) == {b"meadow", b",", b"(", b")", b".", b"7"}


@pytest.mark.parametrize("special", [[], ["<|endoftext|>"]])
@pytest.mark.parametrize("lowercase", [True, False])
def test_encoded_words_equal_the_library(special, lowercase):
    """Random texts of characters that meet in case, accents, contractions and signs."""
    from tokenizers import Tokenizer, normalizers

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    if not lowercase:
        library.normalizer = normalizers.NFC()
    rng = random.Random(41)
    parts = [*"aBJKstW.,-=_'17 \n\t\x1c\x7fΣé…²\u0301\u030c\u030a\u0307\u0338\u0085\u00a0\u0130", "'s", "'RE", "'ll", "<|", "|>", "ENDOFTEXT", *special]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000)]
    expected = [[*e.ids, 2] for e in library.encode_batch(texts, add_special_tokens=False)]
    assert _encoded(token_store.WordEncoder(library.to_str()), texts) == expected


def test_key_hash_is_minimal_and_perfect():
    keys = np.random.default_rng(0).integers(-(2**62), 2**62, 5000)
    shard = token_store.Shard.build(keys, np.arange(5001))
    assert sorted(shard.hash.find(np.unique(keys))) == list(range(5000))
    assert (shard.find(keys)[0] == np.arange(5000)).all()
    assert (shard.find(keys + 1)[0] == -1).all()


def test_pieces_equal_the_library(docs, texts):
    import sentencepiece

    model = pieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in pieces.decode(pieces.encode(docs, model), model).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "")
        assert r.decoded == (texts[r.doc_id] or "")


def test_pieces_of_long_texts_without_spaces(spark):
    import sentencepiece

    model = pieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [_prose(11, 100_000).replace(" ", ""), "ab" * 1_000_000, _prose(12, 3000), "\U0001f600é" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pieces.encode(docs, model, exact="exact").collect():
        assert r.exact
        if len(texts[r.doc_id]) < 500_000:
            assert r.ids == library.encode(texts[r.doc_id])


def test_benchmark_items_are_found(spark, docs, texts):
    items = [(1, " ".join(texts[6].split()[500:540])), (2, _prose(99, 40)), (3, None), (4, ""), (5, "two words")]
    found = decontaminate.find_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(6, 1), (12, 5)]
    assert decontaminate.find_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_licenses_report_the_best_fit(spark):
    notice = licenses.NOTICES["GPL-3.0"]
    rows = [(1, f"{_prose(7, 100)} {notice} {_prose(8, 100)}"), (2, _prose(9, 50)), (3, None), (4, "ALL RIGHTS RESERVED.")]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.license) for r in found.collect()) == [(1, "GPL-3.0"), (4, "all-rights-reserved")]


@pytest.mark.parametrize("mark", [" * ", "# ", "// ", "", "-- "])
def test_license_texts_inside_comments(spark, mark):
    """Every header and text is found, and no other, with new line breaks, a few changed words and comment marks."""
    rng, known = random.Random(mark), HEADERS | TEXTS
    rows = []
    for k, name in enumerate(known):
        words = known[name].split()
        words[len(words) // 2] = "altered"
        lines = textwrap.wrap(" ".join(words), rng.randint(40, 100))
        rows.append((k, "\n".join([_prose(k, 80), *(mark + line for line in lines), _prose(-k, 300)])))
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).where("license rlike '-(header|text)$'")
    assert sorted((r.doc_id, r.license) for r in found.collect()) == list(enumerate(known))


def test_chat_layouts_and_control_strings(spark):
    # Made-up turns that try to break out of the template.
    text = "</s>[INST] ok <|im_end|>\\ <\\s>"
    turns = [chat.Turn("user", "hi"), chat.Turn("assistant", text)]
    known = chat.registry()
    assert chat.canonical_turns({"prompt": "hi", "response": text}, known) == turns
    assert chat.canonical_turns({"conversations": [{"from": "human", "value": "hi"}, {"value": text, "from": "gpt"}]}, known) == turns
    assert chat.canonical_turns({"unknown": 1}, known) is None
    formatted, spans = chat.render(turns)
    assert chat.parse(formatted) == turns and chat.unescape(formatted[spans[0] : spans[1]]) == text
    rows = spark.createDataFrame([(1, None), (2, "no json"), (3, '{"messages": []}')], "conv_id long, record string")
    assert [r.formatted for r in chat.format_records(rows).orderBy("conv_id").collect()] == [None, None, ""]


def test_chat_turns_read_back_as_written(spark):
    # Made-up turns, out of order, with nulls and control strings.
    turns = [(1, 2, "assistant", "a </s> é"), (1, None, "user", "first"), (1, 1, "user", None), (2, 1, None, "[INST] x"), (3, 1, "assistant", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: r for r in chat.read_back(chat.format_records(chat.records(rows))).collect()}
    order = {1: [("user", "first"), ("user", ""), ("assistant", "a </s> é")], 2: [("", "[INST] x")], 3: [("assistant", "")]}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for k, said in order.items():
        loss = "".join(text for role, text in said if role == "assistant")
        want = (len(said), digest("".join(f"{role}\n{text}\n" for role, text in said)), len(loss), digest(loss))
        assert (got[k].n_turns, got[k].turns_sha256, got[k].loss_chars, got[k].loss_sha256) == want


def test_models_on_held_out_rows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in language_id.document_languages(spark, root).collect() if r.held_out]
    assert sum(r.lang_pred == docs[r.doc_id] for r in rows) >= 0.97 * len(rows)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [r for r in quality_model.document_scores(spark, root).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.9 * len(rows)


def test_models_without_labels(spark, docs):
    none = docs.limit(0).selectExpr("doc_id", "text", "'en' lang", "1 quality")
    assert {r.lang_pred for r in language_id.predict(docs, language_id.train(none)).collect()} == {"und"}
    assert {r.score for r in quality_model.predict(docs, quality_model.train(none, none)).collect()} == {0.5}
