"""The text jobs over whole small tables, against plain Python versions or exact round trips."""

import base64
import hashlib
import math
import os
import zlib
from collections import Counter

import pytest
import tiktoken

from martsmith.llm import jobs, tokens
from tests.conftest import tables_dir
from tests.llm import reference

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return tables_dir(request.param)


def texts(spark, folder):
    return [(r.doc_id, r.text) for r in jobs.table(spark, folder, "documents").select("doc_id", "text").collect()]


def same(rows, expected):
    assert Counter(map(tuple, rows)) == Counter(expected)


def test_benchmark_passages_equal_a_plain_search(spark, folder):
    items = [tuple(r) for r in jobs.table(spark, folder, "benchmark").collect()]
    expected = []
    for doc_id, text in texts(spark, folder):
        n, hit, found = reference.passages(text, items)
        expected.append((doc_id, n, hit, len(found), reference.sha(",".join(found)), hit > 0))
    assert any(x[-1] for x in expected)
    same(jobs.run_find_benchmark_passages(spark, folder).collect(), expected)


def test_quality_measures_equal_a_plain_count(spark, folder):
    got = jobs.run_judge_quality(spark, folder).collect()
    expected = []
    for doc_id, text in texts(spark, folder):
        m = reference.quality(text)
        expected.append((doc_id, *m, m[0] < 10 or 100 * m[4] > 20 * m[0]))
    same([r[:7] for r in got], expected)
    assert not any(r.kept and r.base_failed for r in got)


def test_known_secrets_equal_a_plain_search(spark, folder):
    kinds = ["assign", "access", "hex"]
    got = jobs.run_find_secrets(spark, folder).collect()
    expected = []
    for doc_id, text in texts(spark, folder):
        found = reference.secrets(text)
        listed = ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in found)
        expected.append((doc_id, *(sum(k == i for _, k, _ in found) for i in range(3)), reference.sha(listed)))
    same([r[:5] for r in got], expected)


def test_shards_are_of_equal_size_and_without_gaps(spark, folder):
    rows = jobs.run_deal_shards(spark, folder).collect()
    expected = []
    for doc_id, text in texts(spark, folder):
        raw = (text or "").encode()
        expected.append((doc_id, len(raw) + 16, zlib.crc32(raw)))
    same([r[:3] for r in rows], expected)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(40))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_token_ids_equal_those_of_the_tokenizer(spark, folder):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    whole = tiktoken.Encoding("whole", pat_str=tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for doc_id, text in texts(spark, folder):
        ids = whole.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), reference.sha(",".join(map(str, ids))), reference.sha(text or "")))
    same(jobs.run_encode_tokens(spark, folder).collect(), expected)


def test_language_is_right_on_held_out_documents(spark, folder):
    truth = {r.doc_id: r.lang for r in jobs.table(spark, folder, "documents").collect()}
    got = jobs.run_identify_language(spark, folder).collect()
    assert len(got) == jobs.table(spark, folder, "documents").count()
    judged = [r for r in got if r.held_out and truth[r.doc_id] and r.lang_pred != "und"]
    assert sum(r.lang_pred == truth[r.doc_id] for r in judged) >= 0.95 * len(judged)
    assert all(0 <= r.score <= 1 for r in got)


def test_scores_use_contexts_and_the_base_is_exact(spark, folder):
    docs = texts(spark, folder)
    tokenised = [(i, (t or "").encode().lower().split() + [b"end mark"], zlib.crc32(str(i).encode()) % 7 == 2)
                 for i, t in docs]
    counts = Counter(w for _, words, held_out in tokenised if not held_out for w in words)
    size = sum(counts.values())
    expected = Counter()
    for i, words, held_out in tokenised:
        base = sum(math.log10((counts[w] + 1) / (size + len(counts) + 1)) for w in words)
        expected[i, held_out, len(words), sum(w in counts for w in words), size, round(base, 4)] += 1
    rows = jobs.run_score_texts(spark, folder).collect()
    assert Counter((*r[:5], round(r.base_score, 4)) for r in rows) == expected
    # On held-out texts the tree has to beat the frequencies of single bytes by far.
    seen = Counter(b for _, words, held_out in tokenised if not held_out for w in words for b in w + b" ")
    single = sum(math.log10((seen[b] + 1) / (seen.total() + 256))
                 for _, words, held_out in tokenised if held_out for w in words for b in w + b" ")
    assert all(r.score < 0 for r in rows)
    assert sum(r.score for r in rows if r.held_out) > 0.8 * single


def test_similar_texts_equal_a_plain_join(spark, folder):
    expected = reference.similar(texts(spark, folder))
    got = {r.doc_id: (r.class_id, r.n_links) for r in jobs.run_join_similar_texts(spark, folder).collect()}
    assert any(n for _, n in expected.values())
    assert got == expected


def test_pages_come_back_from_their_archives(spark, folder):
    pages = [(r.page_id, (r.html or "").encode()) for r in jobs.table(spark, folder, "pages").collect()]
    largest = {}
    for page_id, payload in pages:
        largest[payload] = max(page_id, largest.get(payload, page_id))
    expected = []
    for page_id, payload in pages:
        original = largest[payload]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, "response" if page_id == original else "revisit",
                         None if page_id == original else original))
    same(jobs.run_archive_pages(spark, folder).collect(), expected)
