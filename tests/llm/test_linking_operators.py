"""Similarity joins against all pairs, page archives and chats by exact round trips."""

import hashlib
import random

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from rankfold.llm import jaccard_join
from rankfold.llm.chat_format import format_conversations, headed_turns, read_turns, render_by_turns, unescape
from rankfold.llm.components import connected_components
from rankfold.llm.jaccard_join import block_keys, ngram_jaccard_components
from rankfold.llm.near_vectors import near_vector_components
from rankfold.llm.vector_graph import VectorGraph
from rankfold.llm.warc import make_archive, read_archive, read_archives, write_archives


def smallest_reachable(ids, links):
    first = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(first[a], first[b])
            changed |= first[a] != low or first[b] != low
            first[a] = first[b] = low
    return first


def test_components_of_paths_stars_and_rings(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(201, 260)] + [(7, 7), (8, 9), (9, 8)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    rng.shuffle(links)
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable({x for pair in links for x in pair}, links)
    assert found == {k: v for k, v in want.items() if k != v}


@pytest.mark.parametrize("grams_per_task", [2_000_000, 400])
def test_jaccard_join_equals_all_pairs(spark, grams_per_task):
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three", "one two  THREE", "Élan vital x", "élan vital x"]
    for size in (12, 30, 31, 90, 200):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + size // 25)):
                copy[rng.randrange(size)] = f"n{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    texts += texts[-3:]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("component", F.lit(1))
    sets = {}
    for i, text in enumerate(texts):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    first = smallest_reachable(sets, links)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in ngram_jaccard_components(docs, grams_per_task=grams_per_task).collect()}
    assert found == {i: (len(x), first[i]) for i, x in sets.items()}
    assert ngram_jaccard_components(docs.limit(0)).isEmpty()


def test_no_task_holds_a_large_group_of_documents_with_a_common_passage(spark, monkeypatch):
    link_rows, limit = jaccard_join.link_rows, 6000

    def bounded(sets, first, percent):
        assert sum(map(len, sets)) <= 3 * limit
        return link_rows(sets, first, percent)

    monkeypatch.setattr(jaccard_join, "link_rows", bounded)
    page = " ".join(f"w{k}" for k in range(255))
    texts = [f"{page} " + " ".join(f"n{i}x{k}" for k in range(45)) for i in range(200)]
    texts += [x + " end" for x in texts[:50]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in ngram_jaccard_components(docs, grams_per_task=limit).collect()}
    assert found == {i: i % 200 for i in range(250)}


@pytest.mark.parametrize("percent", [80, 90])
def test_unrelated_sets_rarely_share_a_block(percent):
    rng = np.random.default_rng(6)
    keys = [block_keys(rng.integers(0, 2 ** 63, 300).astype(np.uint64), percent) for _ in range(200)]
    assert len(np.unique(np.concatenate(keys))) == sum(len(np.unique(x)) for x in keys)


@pytest.mark.parametrize("shard_rows", [8192, 60])
def test_near_vectors_find_nearly_all_links(spark, shard_rows):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=16).tolist(), i % 2) for i in range(300)]
    centre = rng.normal(size=16)
    rows += [(i, (centre + 0.15 * rng.normal(size=16)).tolist(), 0) for i in range(300, 420)]
    rows += [(i, rows[5][1], 1) for i in range(420, 440)]
    odd = [(500, None, 0), (501, [0.0] * 16, 0), (502, [None] + [1.0] * 15, 0), (503, [float("nan")] * 16, 0),
           (504, [float("inf")] * 16, 0), (505, rows[0][1], None), (506, rows[0][1][:8], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r for r in near_vector_components(table, shard_rows=shard_rows).collect()}
    v = np.array([x[1] for x in rows])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    label = np.array([x[2] for x in rows])
    near = (v @ v.T >= 0.93) & (label[:, None] == label)
    first = smallest_reachable(range(len(rows)), np.argwhere(near).tolist())
    assert len(found) == len(rows) + len(odd)
    counts = np.array([found[x[0]]["n_links"] for x in rows])
    assert (counts <= near.sum(1) - 1).all() and counts.sum() >= 0.98 * (near.sum() - len(rows))
    assert np.mean([found[i]["component_id"] == first[i] for i in range(len(rows))]) >= 0.98
    assert all((found[i[0]]["n_links"], found[i[0]]["component_id"]) == (0, i[0]) for i in odd)
    assert near_vector_components(table.limit(0)).isEmpty()


def unit_vectors(rng, n, size=32):
    v = rng.normal(size=(n, size))
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def test_beams_widen_while_rare_partners_are_missed():
    class Narrow(VectorGraph):
        """Misses every second query's partners until beams are wider."""

        def within(self, queries, least, beam, slack):
            for query, node in super().within(queries, least, beam, slack):
                found = (query % 2 == 0) | (beam > 16)
                yield query[found], node[found]

    rng = np.random.default_rng(8)
    nodes, queries = unit_vectors(rng, 1000), unit_vectors(rng, 4000)
    queries[:40] = nodes[:40]
    found, _ = Narrow(nodes).link(queries, 0.93, np.ones(1000, np.int64))
    assert found[:40].tolist() == [1] * 40 and not found[40:].any()


def test_copies_count_even_if_a_vector_does_not_find_itself():
    graph = VectorGraph(unit_vectors(np.random.default_rng(9), 1000))
    graph.layers[0].links[graph.layers[0].links == 700] = -1  # no way leads to this node
    copies = np.ones(1000, np.int64)
    copies[700] = 5000
    found, _ = graph.link(graph.vectors, 0.93, copies, own=True)
    assert found[700] == 4999 and found.sum() == 4999


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>" + "für alle " * 50
    html = [long, long, "short", "short", None, "", "x" * 100, "x" * 100, "x" * 99, "x" * 99, "<b>🙂</b>" * 4000]
    pages = [(20 - i, None if i == 3 else f"http://a/{i}\n", x) for i, x in enumerate(html)]
    archives = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    found = {r["page_id"]: r for r in read_archives(archives).collect()}
    assert len(found) == len(pages)
    for page_id, _, text in pages:
        data = (text or "").encode()
        first = min(i for i, _, x in pages if x == text)
        row = found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        refers = first if len(data) >= 100 and first != page_id else None
        assert (row["record_type"], row["refers_to"]) == ("revisit" if refers else "response", refers)


def test_each_archived_record_can_be_read_alone():
    head = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    blocks = [b"<html>%d</html>" % i * 30 for i in range(200)]
    data = make_archive([head % (len(x), x) for x in blocks])
    assert [block for _, block in read_archive(data)] == blocks
    size = int.from_bytes(data[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(data[8:8 + size])
    last = data.rindex(zstandard.FRAME_HEADER)
    alone = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(data[last:])
    assert alone.endswith(blocks[-1] + b"\r\n\r\n")


def test_chats_come_back_and_rewriting_templates_are_found(spark):
    # Made-up turns that hold the template's own control strings.
    nasty = ["\\### assistant: </turn> ok", "\\", "a</turn>\n### user: b", " lead", "", None, "<", "### "]
    rows = [(c, t, ("user", "assistant")[t % 2], nasty[(c + t) % len(nasty)]) for c in range(8) for t in range(5)]
    rows += [(99, None, None, None), (99, 1, "assistant", "x"), (99, 1, "assistant", "x")]
    chats = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for chat in chats.collect():
        want = sorted((r for r in rows if r[0] == chat["conv_id"]), key=lambda r: (r[1] is not None, r[1] or 0))
        turns = [(r[2] or "", r[3] or "") for r in want]
        assert read_turns(chat["formatted"]) == turns and not chat["rewrites_history"]
        spans = [unescape(chat["formatted"][s["start"]:s["end"]]) for s in chat["loss_spans"]]
        assert spans == [text for role, text in turns if role == "assistant"]

    def last_only(turns):
        """Drops the text of all turns but the last, as templates that hide old reasoning do."""
        return headed_turns([(role, "") for role, _ in turns[:-1]] + turns[-1:])
    assert render_by_turns([("user", "a"), ("assistant", "b")], last_only).rewrites
    assert render_by_turns([], headed_turns).spans == []
