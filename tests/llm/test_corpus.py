"""Corpus operators against brute-force versions on small made-up texts."""

import hashlib
import os
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from halyard.llm import (chat_format, exact_dedup, language_id, line_dedup, mixing, packing, passages,
                         quality_rules, substring_dedup, suffix_dedup)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, kept string, component string"


def made_up_texts():
    """Invented prose with copies, near copies, shared passages, repeated lines and odd rows."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdeéß", k=draw.randint(1, 6)))
    vocabulary = [word() for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage = prose(60)
    texts = [None, "", " \n\t ", "a", "a" * 900, "one two", "ONE two", "123 456 ##", prose(3000)]
    for k in range(60):
        text = prose(draw.randint(5, 150))
        if k % 4 == 0:
            text += "\n" + passage + "\n" + prose(10)
        texts.append(text)
        if k % 3 == 0:
            texts.append(text)
        if k % 5 == 0:
            texts += [text.replace(text.split()[j], "edited", 1) for j in range(3)]
    return texts


@pytest.fixture(scope="module")
def texts():
    order = made_up_texts()
    random.Random(1).shuffle(order)
    return dict(enumerate(order))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None, None if k % 7 == 0 else f"s{k % 3}", 0, -1, "clash", "clash") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().split()


def shingles(tokens, n):
    return {tuple(tokens[i:i + n]) for i in range(len(tokens) - n + 1)} or ({tuple(tokens)} if tokens else set())


def components(sets, percent):
    """Least member that links lead to, by comparing all pairs."""
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {k: root(k) for k in sets}


def test_exact_duplicates(docs, texts):
    groups = {}
    for k, t in texts.items():
        groups.setdefault(t or "", []).append(k)
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    for text, members in groups.items():
        for k in members:
            assert got[k][1:] == (max(members), len(members), k == max(members), hashlib.sha256(text.encode()).hexdigest())


def test_exact_duplicates_keep_one_of_repeated_rows(spark):
    rows = spark.createDataFrame([(5, "x"), (5, "x"), (1, "x"), (None, "y"), (None, "y")], "doc_id long, text string")
    kept = [(r.doc_id, r.group_size) for r in exact_dedup.exact_duplicates(rows).filter("kept").collect()]
    assert sorted(kept, key=str) == [(5, 3), (None, 2)]


@pytest.mark.parametrize("class_limit", [50_000, 1])
def test_repeated_strings(docs, texts, class_limit):
    length = 40
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(b[i:i + length] for b in data.values() for i in range(len(b) - length + 1))
    marked = suffix_dedup.repeated_strings(docs, length, class_limit=class_limit)
    got = {r.doc_id: r for r in suffix_dedup.removal_digests(marked).collect()}
    for k, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        left = bytes(x for x, y in zip(b, gone) if not y)
        spans = bytes(b"\0" + gone).count(b"\0\1")
        assert got[k][1:] == (len(b), sum(gone), spans, hashlib.sha256(left).hexdigest())


def test_portions_are_small_and_keep_classes_whole():
    heads = pa.array([k // 5 for k in range(1000)])
    batches = pa.table({"head": heads}).to_batches(max_chunksize=7)
    taken = []
    source = (taken.append(x) or x for x in batches)
    parts = passages.portions(source, 20, "head")
    first = next(parts)
    assert first.num_rows <= 32 and len(taken) <= 5
    parts = [first, *parts]
    assert pa.concat_tables(parts).column("head").to_pylist() == heads.to_pylist()
    assert max(x.num_rows for x in parts) <= 32
    assert all(a.column("head")[-1] != b.column("head")[0] for a, b in zip(parts, parts[1:]))


def test_repeats_are_found_across_portions(spark, docs, monkeypatch):
    def digests():
        return [sorted(module.removal_digests(marked).collect(), key=str) for module, marked in (
            (suffix_dedup, suffix_dedup.repeated_strings(docs, 40)), (substring_dedup, substring_dedup.repeated_passages(docs, 6)))]

    at_once = digests()
    monkeypatch.setattr(passages, "BUCKET_ROWS", 20)
    monkeypatch.setattr(passages, "CONTEXT_ROWS", 20)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        assert digests() == at_once
    finally:
        spark.conf.set(size, before)


@pytest.mark.parametrize("class_limit", [50_000, 1])
def test_repeated_passages(docs, texts, class_limit):
    length, first = 6, {}
    for k in sorted(texts):
        for window in zip(*(words(texts[k])[i:] for i in range(length))):
            first.setdefault(window, k)
    marked = substring_dedup.repeated_passages(docs, length, class_limit=class_limit)
    got = {r.doc_id: r for r in substring_dedup.removal_digests(marked).collect()}
    for k, t in texts.items():
        own = words(t)
        gone = [False] * len(own)
        for i in range(len(own) - length + 1):
            if first[tuple(own[i:i + length])] < k:
                gone[i:i + length] = [True] * length
        left = b" ".join(w for w, g in zip(own, gone) if not g)
        assert got[k][1:] == (len(own), sum(gone), hashlib.sha256(left).hexdigest())


def test_later_lines(docs, texts):
    lines = {(k, i): shingles([w.lower() for w in line.encode().split()], 5)
             for k, t in texts.items() for i, line in enumerate((t or "").split("\n"))}
    order = sorted(lines)
    later = {x for i, x in enumerate(order) if lines[x] and any(
        100 * len(lines[x] & lines[y]) >= 80 * len(lines[x] | lines[y]) for y in order[:i])}
    cut = {r.row.doc_id: r for r in line_dedup.without_later_lines(docs).collect()}
    for k, t in texts.items():
        gone = [i for i in range(len((t or "").split("\n"))) if (k, i) in later]
        assert cut[k].removed == gone
        assert cut[k].text == (None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone))


def test_a_line_stays_if_only_later_ones_match(spark):
    # Made-up lines: the third resembles the first two, which differ too much from each other; the fifth resembles the second.
    own = [f"w{i}" for i in range(104)]
    one, two, five = ["x"] + own[6:], own[:-6] + ["y"], own[1:-6] + ["y"]
    text = "\n".join(" ".join(x) for x in (one, two, own, ["other"] * 3, five))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    sets = [shingles(x, 5) for x in (one, two, own)]
    similar = lambda a, b: len(a & b) / len(a | b) >= 0.9
    assert not similar(sets[0], sets[1]) and similar(sets[0], sets[2]) and similar(sets[1], sets[2])
    assert line_dedup.without_later_lines(docs, percent=90).first().removed == [2, 4]


def test_quality_measures(docs, texts):
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs).collect()}
    for k, t in texts.items():
        own = words(t)
        windows = Counter(zip(*(own[i:] for i in range(8))))
        repeated = {j for i in range(len(own) - 7) if windows[tuple(own[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = Counter(x for x in (t or "").split("\n") if x.encode().split())
        assert (got[k].n_words, got[k].word_chars, got[k].n_symbols, got[k].n_dup_lines, got[k].n_repeat_words) == (
            len(own), sum(len(w.decode()) for w in own), sum((t or "").count(c) for c in "#*$%&|<>"),
            sum(n - 1 for n in lines.values()), len(repeated))


def test_common_lines_condemn_documents_without_other_words(spark):
    body = lambda k: " ".join(f"w{k}x{i}" for i in range(30))
    menu = " ".join(f"menu{i}" for i in range(40))
    rows = [(k, f"{menu.upper()}\n{body(k)}" if k % 2 else body(k), "host") for k in range(60)] + [(99, menu + "\nshort one", "host"), (100, menu, "other")]
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[1].common_lines == [0] and got[1].n_common_words == 40 and got[2].common_lines == []
    assert got[2].kept and got[100].kept and not got[99].kept and not got[99].base_failed


def test_common_lines_are_judged_alike_in_large_hosts(spark):
    # Made-up pages: 25 of 3000 consist mostly of the same footer; one text with a line of its own is copied 30 times.
    footer = " ".join(f"footer{i}" for i in range(40))
    body = lambda k, n: " ".join(f"w{k}x{i}" for i in range(n))
    rows = [(k, f"{body(k, 5)}\n{footer}" if k < 25 else body(k, 25), "host") for k in range(3000)] + [(k, body("copy", 25), "host") for k in range(3000, 3030)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs).collect()}
    once = quality_rules.apply_quality_rules(docs, copies_count_once=True).filter("doc_id >= 3000")
    assert {r.kept for r in once.collect()} == {True}
    assert all(got[k].common_lines == [1] and not got[k].kept for k in range(25))
    assert all(got[k].common_lines == [] and got[k].kept for k in range(25, 3000))
    assert all(got[k].common_lines == [0] and not got[k].kept for k in range(3000, 3030))


def test_languages_of_held_out_texts(spark):
    # Invented languages that differ in their syllables.
    draw = random.Random(2)
    syllables = {"en": "the ing er", "de": "sch ung ein", "fr": "eau que oi", "es": "ción ar ña"}
    rows = [(k, " ".join("".join(draw.choices(syllables[lang].split(), k=2)) for _ in range(25)), lang)
            for k in range(400) for lang in [draw.choice(list(syllables))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id < 300"))
    got = language_id.predict(docs.filter("doc_id >= 300"), model, ["doc_id", "lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got) and all(0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ## 3"), (4, "Ω")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language_id.predict(odd, model, ["doc_id"]).orderBy("doc_id").collect()] == [True, True, True, False]
    assert {r.lang_pred for r in language_id.predict(odd, None, ["doc_id"]).collect()} == {"und"}


def test_copies_do_not_swell_the_training_sample(spark):
    # Invented texts, each with 50 copies.
    texts = spark.range(40).selectExpr("concat('text ', id) as text", "if(id < 30, 'en', 'de') as lang")
    drawn = language_id.draw_labelled(texts.crossJoin(spark.range(50)), per_language=30).collect()
    assert len(drawn) == len(set(drawn)) == 40


def test_mix_meets_capped_targets(docs, texts):
    mix = mixing.mix_sources(docs, (3, 1, 2), 1.5, 2.0, keep=["doc_id", "source"]).select("kept.*", "size", "source_size", "target", "repeats").collect()
    sizes = Counter()
    for r in mix:
        assert r.size == len(words(texts[r.doc_id])) and 0 <= r.repeats <= 2
        sizes[r.source] += r.size
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (3, 1, 2, 3)))
    target, left = {}, 1.5 * sum(sizes.values())
    while True:  # fill, cap what overflows, share out the rest
        open_sources = [s for s in sizes if s not in target]
        level = left / sum(weight[s] for s in open_sources) if open_sources else 0
        full = [s for s in open_sources if level * weight[s] > 2 * sizes[s]]
        if not full:
            break
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
    target |= {s: level * weight[s] for s in open_sources}
    for source in sizes:
        own = [r for r in mix if r.source == source]
        assert own[0].target == pytest.approx(target[source])
        assert abs(sum(r.size * r.repeats for r in own) - target[source]) <= max(r.size for r in own) / 2


def test_plan_fills_sequences():
    draw = random.Random(3)
    histogram = Counter(min(4096, int(draw.lognormvariate(6.3, 0.9)) + 1) for _ in range(20_000))
    plan = packing.Plan(dict(histogram), 4096)
    assert plan.used == dict(histogram)
    assert plan.sequences <= 1.01 * sum(k * n for k, n in histogram.items()) / 4096 + 1


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, capacity = Tokenizer.from_file(path), 256
    pieces = packing.pack_documents(docs, path, capacity).collect()
    filled = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= capacity
    for k, t in texts.items():
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        own = sorted((r.start, r.length, r.ids_crc32) for r in pieces if r.doc_id == k)
        assert own == [(i, len(x), zlib.crc32(b"".join(n.to_bytes(4, "little") for n in x)))
                       for i in range(0, len(ids), capacity) for x in [ids[i:i + capacity]]]


def test_words_are_tokenised_as_in_whole_texts():
    from tokenizers import Tokenizer

    # Made-up words: some hold the mark that separates words, one a control string of the vocabulary.
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for odd in ([], [packing.MARK, f"a{packing.MARK}b"], ["<|endoftext|>x", "\u0301e", "it's", "\u00a0"]):
        own = [f"w{k}." for k in range(300)] + odd + ["Straße"]
        ids, counts = packing.WordTokenizer(path).encode_words(own)
        single = [tokenizer.encode(w, add_special_tokens=False).ids for w in own[290:]]
        assert counts[290:].tolist() == [len(x) for x in single]
        assert ids.tolist() == tokenizer.encode(" ".join(own), add_special_tokens=False).ids


def test_events_fold_into_final_messages(spark):
    # A made-up chat log: streamed deltas, an edit, an answer generated anew, and texts that look like the marks.
    log = [(1, "a", 0, 1, "message", "user", "hi </s>[INST]"), (1, "b", 1, 2, "message", "assistant", "draft"),
           (1, "b", 1, 3, "regenerate", None, None), (1, "b", 1, 4, "delta", None, r"<\s>"), (1, "b", 1, 5, "delta", None, "x[/INST]"),
           (1, "a", 0, 6, "edit", None, r"hey \</s> <\\s>"), (2, "c", None, 1, "delta", None, None)]
    events = spark.createDataFrame(log, "conv_id long, message_id string, turn long, sequence long, kind string, role string, text string")
    rendered = chat_format.render(chat_format.fold_events(events))
    read = rendered.select("conv_id", chat_format.read_turns(rendered.formatted).alias("turns"),
                           chat_format.read_loss(rendered.formatted, rendered.loss_spans).alias("loss")).orderBy("conv_id").collect()
    assert [tuple(t) for t in read[0].turns] == [("user", r"hey \</s> <\\s>"), ("assistant", r"<\s>x[/INST]")]
    assert read[0].loss == r"<\s>x[/INST]"
    assert [tuple(t) for t in read[1].turns] == [("", "")] and read[1].loss == ""


def test_pipeline_keeps_different_texts_that_share_an_id(spark):
    import corpus_pipeline

    # Made-up texts: three share an id, two have none, one of them twice; "menu" repeats in the second text of id 7 only.
    prose = lambda name: " ".join(f"{name}{i}" for i in range(20))
    rows = [(1, prose("menu")), (7, f"{prose('a')}\n{prose('b')}"), (7, f"{prose('menu')}\n{prose('c')}"), (7, prose("d")),
            (-3, prose("g")), (None, prose("e")), (None, prose("e")), (None, prose("f")), (2**63 - 1, prose("f"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = corpus_pipeline.drop_repeated_lines(spark, docs, "").cache()
    want = {(1, prose("menu")), (7, f"{prose('a')}\n{prose('b')}"), (7, prose("c")), (7, prose("d")), (-3, prose("g")),
            (None, prose("e")), (2**63 - 1, prose("f"))}
    assert {tuple(r) for r in cut.filter("text != ''").collect()} == want
    kept = [tuple(r) for r in corpus_pipeline.keep_one_near_duplicate(spark, docs, "").collect()]
    assert len(kept) == 7 and sum(r[0] == 7 for r in kept) == 3 and sum(r[0] is None for r in kept) == 1


def test_pipeline_stages_keep_columns_and_take_odd_rows(spark, docs, empty):
    import corpus_pipeline

    odd = docs.unionByName(docs.limit(3)).unionByName(spark.createDataFrame([(None, "no id here", None, None, 1, 1, None, None)] * 2, SCHEMA))
    for given in (odd, empty):
        current = given
        for name, stage in corpus_pipeline.STAGES[:-1]:
            current = stage(spark, current, "").cache()
            assert current.columns == given.columns, name
            assert current.count() > 0 or given is empty
        assert corpus_pipeline.STAGES[-1][1](spark, current, "").filter("sequence_id is null").count() == 0
