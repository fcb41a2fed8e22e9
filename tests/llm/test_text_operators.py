"""Language, quality, near duplicates, repeated passages and decontamination on small built texts."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from tickflow.llm import components, decontaminate, language_id, near_duplicates, passage_dedup, quality

DOCS = "doc_id long, text string, score string"


def words(seed: int, count: int, letters: str = "abdeiklmnorstu") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(2, 9))) for _ in range(count)]


def prose(seed: int, count: int = 120, **options) -> str:
    return " ".join(words(seed, count, **options))


def docs(spark, texts: dict):
    return spark.createDataFrame([(i, t, "kept") for i, t in texts.items()], DOCS)


def test_languages_are_told_apart_and_letterless_texts_are_undetermined(spark):
    alphabets = {"aa": "abcdefg", "bb": "mnopqrs", "cc": "éèàçùâê"}
    labelled = [(i, prose(i, 60, letters=a), lang) for i, (lang, a) in enumerate(list(alphabets.items()) * 15)]
    labelled += [(90, None, "aa"), (91, "x", None)]
    model = language_id.learn(spark, spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    texts = {i: prose(1000 + i, 40, letters=a) for i, a in enumerate(alphabets.values())}
    found = language_id.identify(docs(spark, texts | {7: None, 8: "", 9: "12 ²½ !", 10: "Ж"}), model)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found.collect()}
    assert [got[i][0] for i in range(3)] == list(alphabets)
    assert [got[i] for i in (7, 8, 9)] == [("und", 0.0)] * 3
    assert got[10][0] in alphabets and all(0 <= s <= 1 for _, s in got.values())
    nothing = language_id.learn(spark, spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert language_id.identify(docs(spark, {1: "text"}), nothing).first()["lang_pred"] == "und"


def test_every_language_is_learned_however_many_there_are(spark):
    alphabets = {f"l{i:03}": "".join(chr(0x4E00 + 8 * i + k) for k in range(8)) for i in range(130)}
    labelled = [(i, 2 * f"{prose(i, 40, letters=a)} ", lang) for i, (lang, a) in enumerate(alphabets.items())]
    model = language_id.learn(spark, spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    found = language_id.identify(docs(spark, {i: text for i, text, _ in labelled}), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: lang for i, _, lang in labelled}


def test_quality_rules_find_held_out_junk(spark):
    text = lambda i: prose(i, 40) + "." if i % 3 else " ".join(w + "$$" for w in words(i, 40))
    learned = docs(spark, {i: text(i) for i in range(150)} | {500: None})
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(None, 1), (3, None)], "doc_id long, label int")
    model = quality.learn(spark, learned, labels)
    got = quality.score_quality(docs(spark, {i: text(i) for i in range(200, 260)} | {1: None, 2: ""}), model).collect()
    assert all(r["predicted"] == int(r["doc_id"] % 3 > 0) for r in got if r["doc_id"] >= 200)
    assert all(0 <= r["score"] <= 1 for r in got) and len(got) == 62
    unlabelled = quality.learn(spark, learned, labels.limit(0))
    assert quality.score_quality(learned, unlabelled).first()["score"] == 0.5


def plain_fingerprint(text: str) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tree_size", [near_duplicates.TREE_SIZE, 20])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch, tree_size):
    monkeypatch.setattr(near_duplicates, "TREE_SIZE", tree_size)
    monkeypatch.setattr(near_duplicates, "SHARD_SIZE", 16)
    texts = {}
    for group in range(12):
        base = words(group, 300)
        for copy in range(8):
            changed = list(base)
            changed[copy * 20] = f"changed{copy % 6}"
            texts[group * 10 + copy] = " ".join(changed)
    texts |= {900: None, 901: "", 902: " \n", 903: "One", 904: "one", 905: "É É", 906: "é é"}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in texts:
        for j in texts:
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    table = docs(spark, texts)
    got = near_duplicates.group_near_duplicates(spark, table.unionByName(table.limit(5))).distinct().collect()
    assert {r["doc_id"]: (r["code"] % 2**64, r["component_id"]) for r in got} == {i: (prints[i], root(i)) for i in texts}
    kept = near_duplicates.keep_one_of_each(spark, table.unionByName(table.limit(5)))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({root(i) for i in texts})
    assert near_duplicates.keep_one_of_each(spark, table.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = components.connected_components(spark, spark.createDataFrame(links, "node long, other long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_a_repeated_passage_stays_only_in_the_first_document(spark):
    passage = prose(1, 60)
    before = {i: f"{prose(10 + i)} {passage} {prose(50 + i)}" for i in range(2, 8)}
    before |= {20: prose(90), 21: f"{prose(91)} short shared line {prose(92)}", 22: f"{prose(93)} short shared line"}
    before |= {30: None, 31: "", 32: "é", 33: prose(90)}
    table = docs(spark, before)
    cleaned = passage_dedup.remove_repeated_passages(spark, table)
    assert cleaned.columns == table.columns
    after = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert after.keys() == before.keys()
    assert all(after[i] == before[i] for i in (2, 20, 21, 22, 30, 31, 32)) and after[33] == ""
    for i in range(3, 8):
        left = after[i].split()
        assert 240 <= len(left) <= 275 and left[:110] == before[i].split()[:110] and left[-110:] == before[i].split()[-110:]
    assert passage_dedup.remove_repeated_passages(spark, table.limit(0)).count() == 0


def test_passages_with_replaced_words_are_found_and_clean_texts_are_not(spark):
    item = words(1, 40)
    replaced = [f"other{i}" if i % 7 == 3 else w for i, w in enumerate(item)]
    texts = {
        1: f"{prose(5)} {' '.join(item).upper()}! {prose(6)}",
        2: f"{prose(7)} {' '.join(replaced)}",
        3: " ".join(item[12:30]) + " " + prose(8),
        4: prose(9, 4000),
        5: " ".join(item[:9]) + " " + prose(10),
        6: None,
        7: "",
    }
    benchmark = [(1, " ".join(item)), (2, "too short to tell"), (3, None), (None, prose(9, 4000)), (1, " ".join(item))]
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    table = docs(spark, texts)
    found = decontaminate.find_contamination(table.unionByName(table), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (2, 1), (3, 1)]
    assert sorted(r["doc_id"] for r in decontaminate.remove_contaminated(table, items).collect()) == [4, 5, 6, 7]
    assert decontaminate.find_contamination(table, items.limit(0)).count() == 0
    assert "Python" not in decontaminate.find_contamination(table, items)._jdf.queryExecution().toString()


def test_copies_in_scripts_without_spaces_are_found_and_common_phrases_are_not(spark):
    # Sentences made up for this test.
    items = {
        1: "图书馆的管理员每天早上都会把昨天归还的旧书重新放回三楼的架子上",
        2: "このコーヒーは山の上の小さな村で育てられています。よろしくお願いいたします",
        3: "ชาวประมงในกรุงเทพมหานครซ่อมเรือเก่าของเขาทุกเช้าก่อนพระอาทิตย์ขึ้น",
        4: "敏捷的狐狸跳过了懒狗",
    }
    around = {1: "我听说{}这是真的", 2: "昨日は{}と言った", 3: "เขาเล่าว่า{}แล้วก็กลับบ้าน", 4: "他写道{}然后走了"}
    texts = {i: around[i].format(item) for i, item in items.items()}
    texts |= {11: "我们在图书馆的门口等了很久才看到他", 12: "資料を送ります。よろしくお願いいたします", 13: "ฉันอยู่ในกรุงเทพมหานครมาหลายปี"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontaminate.find_contamination(docs(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["equal_share"]) for r in found) == [(i, i, 1.0) for i in items]


def plain_chunks(text: str) -> list[str]:
    """The words of a text, letters of unspaced scripts apart, cut where a word's hash is smallest around it."""
    gear, data, units, at = passage_dedup.gear_table().tolist(), text.encode(), [], 0
    for unit in re.findall("[\u0e00-\u0eff\u3040-\u9fff]|[^ \t-\r\u0e00-\u0eff\u3040-\u9fff]+", text):
        at = data.index(unit.encode(), at) + len(unit.encode())
        # The doubling sums give the byte k places back a weight of 2 ** k.
        rolling = sum(gear[data[at - 1 - k]] << k for k in range(min(8, at))) % 2**32
        units.append((at - len(unit.encode()), at, rolling * 0x9E3779B1 % 2**32))
    chunks, first = [], 0
    for k, (_, end, value) in enumerate(units):
        before = [v for *_, v in units[max(k - 4, 0) : k]]
        after = [v for *_, v in units[k + 1 : k + 5]]
        if k == len(units) - 1 or (all(value < v for v in before) and all(value <= v for v in after)):
            chunks.append(data[units[first][0] : end].decode())
            first = k + 1
    return chunks


def test_chunks_of_any_script_equal_a_plain_reading():
    rng, gear = random.Random(6), passage_dedup.gear_table()
    for _ in range(300):
        text = "".join(rng.choice(["ab", "c", " ", "\n", "字", "かな", "ไทย", "é", "x "]) for _ in range(rng.randrange(80)))
        starts, ends, worth = passage_dedup.chunk(text.encode(), gear)
        assert [text.encode()[a:b].decode() for a, b in zip(starts, ends)] == plain_chunks(text)


def test_repeats_go_in_every_script_and_whole_copies_at_any_length(spark):
    letters = {"zh": "".join(map(chr, range(0x4E00, 0x5200))), "ja": "あいうえおかきくけこさしすせそ", "th": "กขคงจฉชซญดตถทน"}
    rng = random.Random(8)
    passage = lambda script, n: "".join(rng.choice(letters[script]) for _ in range(n))
    texts, at = {0: "six short words are here now", 1: "six short words are here now", 2: "six short"}, 10
    for script in letters:
        shared = passage(script, 600)
        texts |= {at: passage(script, 300) + shared, at + 1: passage(script, 300) + shared + passage(script, 300), at + 2: shared}
        texts[at + 3] = texts[at]
        at += 10
    table = docs(spark, texts).withColumnRenamed("score", "_known")
    got = {r["doc_id"]: r["text"] for r in passage_dedup.remove_repeated_passages(spark, table).collect()}
    assert (got[0], got[1], got[2]) == (texts[0], "", "six short")
    for first in (10, 20, 30):
        assert got[first] == texts[first] and got[first + 3] == ""
        assert 600 <= len(got[first + 1]) < 700 and len(got[first + 2]) < 100


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    clean, copied = prose(71, 60), prose(72, 60)
    table = spark.createDataFrame([(1, clean), (1, copied), (1, copied), (2, clean), (None, copied)], "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each(spark, table).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(0, copied), (1, clean), (1, copied)])
    items = spark.createDataFrame([(5, copied)], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.remove_contaminated(table, items).sort("doc_id").collect()] == [(1, clean), (2, clean)]


def test_long_benchmark_items_in_several_passes(spark, monkeypatch):
    items = spark.createDataFrame([(i, prose(80 + i, 3000)) for i in range(4)], "item_id long, text string")
    quoted = {i: prose(90 + i, 50) + " " + " ".join(prose(80 + i, 3000).split()[1000:1030]) for i in range(4)}
    table = docs(spark, quoted | {9: prose(99, 100)})
    whole = sorted(map(tuple, decontaminate.find_contamination(table, items).collect()))
    monkeypatch.setattr(decontaminate, "SEEDS_PER_PASS", 7000)
    assert sorted(map(tuple, decontaminate.find_contamination(table, items).collect())) == whole
    assert [(a, b) for a, b, _ in whole] == [(i, i) for i in range(4)]
