"""Operators on small inputs against results from plain Python. All texts and values are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagehand.llm import decontamination, language_model, main_text, near_duplicates, packing, pseudonyms, quality_rules, secrets, store, token_files, toxicity
from stagehand.llm.encode import PieceEncoder
from stagehand.llm.store import stored
from stagehand.llm.words import word_hashes

BYTES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, keys string, n int"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice("ba de fi go lu mi no ra se tu vo ze".split()) + draw.choice("lan ter mis dor ven".split()) + str(draw.randrange(40)) for _ in range(n)]


def documents(spark, texts):
    """Rows with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(k, t, "en", "s", "x", 1) for k, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_remembered_pieces_give_the_ids_of_whole_texts(path):
    texts = ["", " ", "a  b", "a \n b", "it's dog'something", "x\n\ny z", " lead", "trail ", "<|endoftext|> hi", "a.b, c'd. 12.5%\r\n q", "漢字 かな。 テ", "é x́ y", "x <|endoftext|>.", "a\x01b \x01 c"] * 2
    encoder = PieceEncoder(path)
    want = [e.ids for e in encoder._tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == want


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_words_next_to_new_punctuation_give_the_ids_of_whole_texts(path):
    texts = ["x İ. İ-y", "see (well-known) a.b!", "one.\nTwo,\n\nthree\r\nfour", "l'air, d'. 's-'s", "so.<|endoftext|> no<|endoftext|>", "é, é. Ж; ½."]
    encoder = PieceEncoder(path)
    want = [e.ids for e in encoder._tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == want


def test_known_words_do_not_go_through_the_tokenizer_again(monkeypatch):
    encoder, sent = PieceEncoder(WORDS), []
    encoder.encode(["some words known already"])
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: sent.extend(texts) or encode(texts))
    encoder.encode(["see words, (known) already.\nnew"])
    assert "new" in "".join(sent) and not any(word in text for word in ("words", "already") for text in sent)


def test_dropping_old_pieces_changes_no_ids(monkeypatch):
    monkeypatch.setattr("stagehand.llm.encode.MAX_REMEMBERED", 40)
    encoder, texts = PieceEncoder(BYTES), [" ".join(prose(k % 5, 30)) for k in range(20)]
    want = [e.ids for e in encoder._tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(encoder.encode([t])[0], "<u4").tolist() for t in texts] == want


@pytest.mark.parametrize("ids", [[], [7], [0] * 5000, [2**32 - 1] * 4096, list(range(9000)), [1, 2**32 - 1] * 3000])
def test_token_file_round_trip(ids):
    content = token_files.encode_file(np.array([5, 6]), np.array([len(ids), 0]), np.array(ids, np.uint32))
    doc_ids, lengths, back = token_files.decode_file(content)
    assert (doc_ids.tolist(), lengths.tolist(), back.tolist()) == ([5, 6], [len(ids), 0], ids)


def test_token_files_hold_every_text(spark):
    texts = ["one two", None, "", "three " * 3000, "one two"]
    rows = token_files.read_token_files(*token_files.write_token_files(documents(spark, texts).orderBy("text"), BYTES, 2)).orderBy("doc_id").collect()
    encode, start = PieceEncoder(BYTES).encode, 0
    for row, text in zip(rows, texts, strict=True):
        want = [*np.frombuffer(encode([text or ""])[0], "<u4").tolist(), 2]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, want)
        start += len(want)


def test_packing_fills_sequences_without_gaps(spark):
    pieces = packing.token_pieces(documents(spark, [" ".join(prose(k, k * 7 % 90)) for k in range(60)] + [None]), WORDS, 0, 64)
    rows = packing.pack(pieces.drop("ids"), 64).collect()
    places = {}
    for row in rows:
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for parts in places.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(places) <= 1.05 * sum(r["length"] for r in rows) / 64 + 1
    whole = packing.sequences(pieces, packing.pack(pieces.drop("ids"), 64)).selectExpr("sum(n_tokens) n", "sum(length(ids)) b").first()
    assert whole["n"] * 4 == whole["b"] == 4 * sum(r["length"] for r in rows)


def test_best_fit_takes_the_tightest_open_sequence():
    sequences, offsets = packing.best_fit(np.array([6, 5, 4, 3, 10]), 10)
    assert offsets.tolist() == [0, 0, 6, 5, 0] and sequences[0] == sequences[2] and sequences[1] == sequences[3]


def test_page_text_is_the_article():
    page = """<html><head><title>t</title></head><body><header>Site</header><nav><a>Home</a></nav><div class="cookie-notice">We use
    cookies.</div><article><header><h1>A &amp; B</h1></header><p>First,   long
    paragraph, with text.<br>More.<p>Second one.</p><ul><li>Item</li></ul></article><aside>Read this.</aside><section id="comments"><p>Nice, very
    nice post, thank you.</p></section><form>Name</form><script>var a = "</p>";</script><footer>Imprint</footer></body></html>"""
    assert main_text.extract_text(page) == "A & B\nFirst, long paragraph, with text. More.\nSecond one.\nItem"
    assert main_text.extract_text("") == main_text.extract_text("<p></p>") == ""


@pytest.mark.parametrize("wrapper", ['div class="content has-sidebar"', "form", 'div id="widget"', 'div class="content"'])
def test_page_text_stays_whatever_its_wrapper_is_called(wrapper):
    first, second = "A first paragraph, with some text in it, and more.", "The second one, which is as long, ends here."
    page = f"""<body><nav><a>Home</a></nav><{wrapper}><h1>Title</h1><p>{first}</p><p>{second}</p><div class="ad">Buy, now.</div>
    <div class="comments"><p>{first * 5}</p></div></{wrapper.split()[0]}><footer>Imprint</footer></body>"""
    assert main_text.extract_text(page) == f"Title\n{first}\n{second}"
    assert main_text.extract_text("<nav><a>Home</a></nav><footer>Imprint</footer>") == ""


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    texts = ["card 4111 1111 1111 1111 and 4111111111111111.", "mail jo.d4@example.com", "at 10.0.200.7 on 2024-02-29", None, "", "no 12 345"]
    rows = [tuple(r) for r in pseudonyms.pseudonymize(documents(spark, texts), "k").orderBy("doc_id").select("text", "n_personal").collect()]
    first, second = re.findall(r"\d[\d ]+\d", rows[0][0])
    assert first.replace(" ", "") == second != "4111111111111111" and len(first) == 19
    total = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(second)))
    assert total % 10 == 0
    assert re.fullmatch(r"mail [a-z]{2}\.[a-z]\d@example\.com", rows[1][0]) and rows[1][0] != texts[1]
    assert re.fullmatch(r"at \d+\.\d+\.\d+\.\d+ on \d{4}-\d\d-\d\d", rows[2][0]) and "10.0.200.7" not in rows[2][0]
    assert rows[3:] == [(None, 0), ("", 0), ("no 12 345", 0)]


def test_page_text_without_head_end_and_with_quotes_in_bare_values():
    text = "A paragraph, with some text in it, and more."
    for start in ("<head><title>t</title><body>", "<html><head><meta charset=utf-8><title>t</title>", "<head></head><body>"):
        page = f"""{start}<nav class=it's><a href=/a>Home</a></nav><div title=it's data-a = "x > y"><p class=b"c>{text}</p><p>{text}</p></div>"""
        assert main_text.extract_text(page) == f"{text}\n{text}"


def test_different_dates_never_meet(spark):
    days = [(d, m, y) for y in (2019, 2020) for m in range(1, 13) for d in range(1, 29)]
    texts = sorted({f"{a}/{b}/{y}" for d, m, y in days for a, b in ((d, m), (m, d))})
    schema = "doc_id long, text string, _personal string, n_personal string"
    rows = spark.createDataFrame([(k, t, "kept", "replaced") for k, t in enumerate(texts)], schema)
    found = pseudonyms.pseudonymize(rows, "k").collect()
    assert len({r["text"] for r in found}) == len(texts)
    assert {(r["_personal"], r["n_personal"]) for r in found} == {("kept", 1)}
    late = lambda text: int(text.split("/")[0]) > 12
    assert all(late(r["text"]) == late(texts[r["doc_id"]]) for r in found)


def test_secrets_have_exact_places(spark):
    texts = ['é password = "abc123" token: xy', "AKIA" + "B7" * 9 + " " + "0a" * 12, None, "plain text"]
    rows = [r[0] for r in secrets.find_secrets(documents(spark, texts)).orderBy("doc_id").select(secrets.written("spans")).collect()]
    assert rows == ["assign:2:20", "access:0:22,hex:23:47", "", ""]


def test_keys_without_digits_are_told_from_long_words(spark):
    draw = random.Random(5)
    # Invented keys, none of them in use.
    keys = ["".join(draw.choices(letters, k=24)) for letters in [secrets.BASE64[:52], secrets.BASE64[:26], secrets.BASE64[26:52]] for _ in range(20)]
    words = (
        "internationalization counterrevolutionaries electroencephalographically uncharacteristically Geschwindigkeitsbegrenzung "
        "Rechtsschutzversicherungsgesellschaften anticonstitucionalmente interdisciplinariedad anticonstitutionnellement "
        "src/main/resources/templates state-of-the-art-results compartmentalization Lebensversicherungsgesellschaft"
    ).split()
    rows = secrets.find_secrets(documents(spark, keys + words * 20)).orderBy("doc_id").collect()
    found = [[span["kind"] for span in row["spans"]] == ["random"] for row in rows]
    assert sum(found[: len(keys)]) >= len(keys) - 2 and sum(found[len(keys) :]) <= 20


def test_rules_count_repeated_windows(spark):
    line = "a b c d e f g h"
    texts = [f"{line}\n{line} i", " ".join(prose(1, 30)) + " #$", None, "\x0b \t"]
    rows = quality_rules.filter_by_rules(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) for r in rows] == [
        (17, 0, 0, 16, True), (31, 2, 0, 0, False), (0, 0, 0, 0, True), (0, 0, 0, 0, True)
    ]


def brute_force_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return label


def test_short_tables_go_to_every_executor(spark, monkeypatch):
    ids = stored(spark.range(8).toDF("doc_id"), "test_ids")
    for most, everywhere in ((8, True), (7, False)):
        monkeypatch.setattr(store, "MOST_HELD", most)
        assert ("strategy=broadcast" in store.held(ids)._jdf.queryExecution().toString()) == everywhere


@pytest.mark.parametrize("chunk_sets", [2000, 12])
def test_near_duplicate_groups_equal_brute_force(spark, chunk_sets):
    base, texts = prose(3, 120), ["", None, "one word", "One word"]
    for k in range(40):
        words = base.copy()
        for at in range(k % 4):
            words[(k * 31 + at * 17) % 120] = f"new{k}"
        texts.append(" ".join(words))
    texts += [" ".join(prose(100 + k, 30 + k)) for k in range(20)] + [texts[5]] * 3
    rows = near_duplicates.near_duplicates(documents(spark, texts), chunk_sets).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == brute_force_groups(texts)


def test_benchmark_text_is_found_also_reworded(spark):
    item = prose(8, 40)
    reworded = [w if k % 9 else "other" for k, w in enumerate(item)]
    texts = [" ".join([*prose(9, 150), *item, *prose(10, 90)]), " ".join([*prose(11, 60), *reworded]), " ".join(prose(12, 300)), None, ""]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    found = decontamination.find_benchmark_text(documents(spark, texts), benchmark)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(0, 1), (1, 1)]
    assert decontamination.common_length(np.array([1, 2, 3, 4]), np.array([2, 9, 4, 1])) == 2


def test_benchmark_text_held_by_a_third_of_all_documents_is_found(spark):
    item = prose(8, 24)
    texts = [" ".join([*prose(100 + k, 60), *(item if k % 3 == 0 else []), *prose(300 + k, 50)]) for k in range(120)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.find_benchmark_text(documents(spark, texts), benchmark)
    assert sorted((r["doc_id"], r["overlap"]) for r in found.collect()) == [(k, 1.0) for k in range(0, 120, 3)]


def test_very_short_benchmark_items_count_word_for_word(spark):
    filler = [" ".join(prose(k, 90)) for k in range(6)]
    texts = [f"{filler[0]} who wrote the old song {filler[1]}", f"{filler[2]} who wrote an old song {filler[3]}", "who wrote the old song", "the old"]
    benchmark = spark.createDataFrame([(1, "Who wrote the old song"), (2, "the old"), (3, None)], "item_id int, text string")
    found = decontamination.find_benchmark_text(documents(spark, texts), benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1.0), (2, 1, 1.0)]


def test_short_benchmark_item_of_mostly_common_words_is_found(spark):
    common, rare = prose(20, 5), ["quorl", "vexim", "jintu"]
    item = [common[0], rare[0], *common[1:3], rare[1], *common[3:], rare[2]]
    texts = [" ".join([*prose(100 + k, 70), *(item if k == 7 else common), *prose(300 + k, 70)]) for k in range(60)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(prose(8, 40)))], "item_id long, text string")
    found = decontamination.find_benchmark_text(documents(spark, texts), benchmark)
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(7, 1)]


def test_word_frequencies_count_every_document_once(spark):
    texts = ["rare " + "often " * 500, "often", "Often other", "", "other"] * 1200
    words = np.unique(word_hashes(["rare often other never"])[0])
    counts = dict(zip(words.tolist(), decontamination.document_frequencies(documents(spark, texts), words).tolist(), strict=True))
    assert [counts[w] for w in word_hashes(["rare often other never"])[0].tolist()] == [1200, 3600, 2400, 0]


def test_every_trusted_text_sets_the_limit_of_its_language(spark):
    docs = documents(spark, [" ".join(prose(k, 40 + k)) for k in range(12)]).withColumn("lang", F.concat(F.lit("l"), "doc_id"))
    labels = spark.range(2_000_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    rows = language_model.classify_quality(docs, labels).collect()
    # The only trusted text of a language is its usual one, so the limit lies the least spread above it.
    above = 2 ** (language_model.FENCE * language_model.LEAST_SPREAD)
    assert len(rows) == 12 and all(r["highest"] == pytest.approx(above * r["perplexity"]) for r in rows)


def test_junk_is_told_from_trusted_text(spark):
    texts = [" ".join(prose(k, 150)) for k in range(40)] + ["%$ ## @@ !! " * 60, None, ""]
    labels = spark.createDataFrame([(k, 1) for k in range(30)], "doc_id long, quality int")
    rows = language_model.classify_quality(documents(spark, texts), labels).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [True] * 40 + [False, True, True]


def test_texts_are_scored_where_they_are_read(spark):
    texts = [" ".join(prose(k, 150)) for k in range(20)] + ["%$ ## @@ Ünknown !! " * 60, "a", None, ""]
    docs = stored(documents(spark, texts), "test_documents")
    for trusted in ("doc_id < 12", "doc_id < 0"):
        counts = language_model.count_grams(docs.where(trusted))
        scores = language_model.score_texts(docs, counts)
        assert "Exchange" not in scores._jdf.queryExecution().toString()
        same = {r["doc_id"]: r["bits"] for r in language_model.score_by_requests(docs, counts).collect()}
        assert {r["doc_id"]: r["bits"] for r in scores.collect()} == pytest.approx(same) and len(same) == len(texts)


def test_toxicity_on_held_out_texts(spark):
    texts = [" ".join([*prose(k, 60), *(["horridword"] if k % 3 == 0 else [])]) for k in range(150)] + [None]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(100)], "doc_id long, toxic int")
    rows = toxicity.score(documents(spark, texts), toxicity.train(documents(spark, texts), labels)).orderBy("doc_id").collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in rows[100:150]) and 0 <= rows[150]["score"] < 0.5


def test_a_passage_is_common_whichever_texts_hold_it(spark):
    notice, holds = "one notice that many texts share", F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) >= 900_000
    docs = spark.range(24_000).toDF("doc_id").withColumn("text", F.when(holds, notice).otherwise(F.concat(F.lit("text number "), "doc_id")))
    common = near_duplicates.common_places(docs)
    shingles = next(near_duplicates._sets([notice]))
    assert common[near_duplicates._place(shingles)].all() and common.sum() == len(shingles)
