"""Functions on single texts against plain versions and exact round trips."""

import os
import random

import numpy as np
import pytest
import tiktoken

from termpulse.llm import byte_bpe, host_rules, language_id, main_text, packing, repeated_text, web_archive
from termpulse.llm.shingles import shingle_set


def random_text(rng, size=60):
    alphabet = "abcdefghiéü€日本 the 'sàñ  \n\t123<|endoftext|>\x00🙂"
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, size)))


def test_token_ids_equal_those_of_merging_by_rank():
    codec = byte_bpe.load_codec(byte_bpe.default_rank_file())
    expected = tiktoken.Encoding("x", pat_str=byte_bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(1)
    texts = [random_text(rng) for _ in range(2000)] + ["", " " * 3000, "ab" * 3000, "é" * 999]
    for text in texts:
        ids = codec.encode(text)
        assert ids == expected.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_measures_of_a_text():
    # Words, code points in words, symbols, repeated lines, words in repeated three-word windows.
    assert host_rules.measure_text(None) == host_rules.measure_text("") == (0, 0, 0, 0, 0)
    assert host_rules.measure_text("a b c d a b c\n#é x") == (8, 11, 1, 0, 6)
    assert host_rules.measure_text("x\n \nx\n \nx ") == (3, 3, 0, 1, 0)


def test_beta_prior_follows_the_hosts():
    assert host_rules.beta_prior(None, None, None) == (1.0, 1.0)
    alpha, beta = host_rules.beta_prior(0.1, 0.0, 0.01)
    assert alpha / (alpha + beta) == pytest.approx(0.1) and alpha + beta == pytest.approx(1000)


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<script>var a='</p>'</script>", ""),
        ("<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>One <b>two\n three<br>four<p>Five</article><footer>x</footer>", "A & B\n\nOne two three four\n\nFive"),
        ("<article><p>Text</p><div class='ad'>Buy</div><form>Mail</form><div id=comments><p>First!</p></div><p>End</article>", "Text\n\nEnd"),
        ("<div class=header><p>no article element but only this</div>", "no article element but only this"),
    ],
)
def test_main_text(html, text):
    assert main_text.main_text(html) == text


PROSE = "The river rose in the night and the lower fields stood under water by the morning, as they had the year before."


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<div class='page has-sidebar'><p>{PROSE}</div>", PROSE),
        (f"<div class='sidebar'><h1>Flood</h1><p>{PROSE}<div class=site-footer>Imprint</div></div>", f"Flood\n\n{PROSE}"),
        (f"<article><p>{PROSE}<section id='related-work'><p>Others</section><div class='related-posts'>More</div></article>", f"{PROSE}\n\nOthers"),
        (f"<head><title>Flood</title><meta charset=utf-8><body><p>{PROSE}", PROSE),
        (f"<div><p>{PROSE}</div><div id=comments><p>{PROSE}<p>{PROSE}</div>", PROSE),
    ],
)
def test_markup_does_not_empty_a_page(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("comments", [
    "<section id=discussion><article>First! Nice post</article></section>",
    "<div class=more-stories><article><h2>Another story</h2><p>Its teaser</article></div>",
    "<div class=user-comments><p>First! Nice post</div>",
])
@pytest.mark.parametrize("page", ["<article><p>{0}<p>{0}</article>{1}", "<main><article><p>{0}<p>{0}</article>{1}</main>", "<article><p>{0}<p>{0}{1}</article>"])
def test_comments_and_teasers_in_articles_of_their_own_are_left_out(page, comments):
    assert main_text.main_text(page.format(PROSE, comments)) == f"{PROSE}\n\n{PROSE}"


def test_a_title_beside_the_article_of_a_main_element_stays():
    assert main_text.main_text(f"<main><h1>Title</h1><article><p>{PROSE}</article></main>") == f"Title\n\n{PROSE}"


@pytest.mark.parametrize(
    "others",
    [
        "<article class=teaser><h3><a href=x>Another story</a></h3></article>" * 3,
        f"<section class=comments><article><p>{PROSE}</article><article><p>{PROSE}</article></section>",
        f"<article class='comment'><p>{PROSE}</article>" * 3,
    ],
)
def test_articles_beside_a_post_do_not_replace_it(others):
    assert main_text.main_text(f"<div class=post><p>{PROSE}<p>{PROSE}</div>{others}") == f"{PROSE}\n\n{PROSE}"


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<h1>Flood</h1><div class=share>Tweet</div><p>{PROSE}<div class=ad>Buy</div><p>The end.", f"Flood\n\n{PROSE}\n\nThe end."),
        (f"<div>Site</div><nav>Home</nav><h2>Flood</h2><nav>Parts</nav><p>{PROSE}<footer>Imprint</footer><div>2024</div>", f"Flood\n\n{PROSE}"),
        (f"<header><h1>Flood</h1></header><p>{PROSE}<h2>Later</h2><aside>Note</aside><p>It fell.<p>{PROSE}", f"Flood\n\n{PROSE}\n\nLater\n\nIt fell.\n\n{PROSE}"),
        (f"<ul><li><a href=a>Home</a><li><a href=b>News</a></ul><p>{PROSE}<ul><li><a href=a>Terms</a><li><a href=b>Mail</a></ul>", PROSE),
        ("<div>Up</div><nav>Home</nav><p>A short page.", "A short page."),
    ],
)
def test_short_blocks_of_an_article_are_kept(html, text):
    assert main_text.main_text(html) == text


def test_rows_are_packed_without_loss():
    rng = random.Random(2)
    documents = [(i, np.arange(rng.randint(1, 90), dtype="<i4") + i) for i in range(200)]
    found = {i: {} for i, _ in documents}
    rows = list(packing.pack(documents, 32, -1))
    for ids, n_ids, ends, resets, docs, offsets in rows:
        tokens = np.frombuffer(ids, "<i4")
        assert len(tokens) == 32 >= n_ids == ends[-1] and (tokens[n_ids:] == -1).all() and (tokens[:n_ids] >= 0).all()
        assert resets == [0, *ends[:-1]]
        for start, end, doc, offset in zip(resets, ends, docs, offsets):
            found[doc][offset] = tokens[start:end].tolist()
    for i, ids in documents:
        assert [t for _, part in sorted(found[i].items()) for t in part] == ids.tolist()
    assert sum(len(ids) for _, ids in documents) > 0.97 * 32 * len(rows)


def test_best_fit_takes_the_least_space_that_is_enough():
    assert packing.best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]


def test_archives_give_back_their_records():
    records = [
        web_archive.record(i, f"http://a.example/{i} x", f"<p>page {i}</p>".encode() * 30, "0" * 64, 1 if i % 7 == 3 else None, "2024-01-01T00:00:00Z")
        for i in range(400)
    ]
    for some in (records, records[:1]):
        files = list(web_archive.archives(iter(some)))
        assert [r for f in files for _, _, r in web_archive.read_archive(f)] == some
    assert list(web_archive.archives(iter([]))) == []


def test_shingles_are_the_distinct_runs_of_words():
    rng = random.Random(3)
    for text in [random_text(rng, 300) for _ in range(300)] + ["", "A b", "a B", None]:
        words = (text or "").encode().lower().split()
        runs = {tuple(words)} if 0 < len(words) < 4 else set(zip(words, words[1:], words[2:], words[3:]))
        assert len(shingle_set(text, 4)) == len(runs)
    assert shingle_set("A  b", 4).tolist() == shingle_set("a b", 4).tolist()


def test_merged_transforms_find_all_repeated_strings():
    rng = random.Random(4)
    strings = ["".join(rng.choice("ab") for _ in range(rng.randint(12, 40))).encode() for _ in range(40)]
    shards = [np.frombuffer(b"".join(s + b"\xff" for s in strings[k::3]), "u1") for k in range(3)]
    text = b"".join(s.tobytes() for s in shards)
    begins, interval = repeated_text.repeated_intervals(shards, 8)
    groups, expected = {}, {}
    for at, number in zip(begins.tolist(), interval.tolist()):
        groups.setdefault(number, set()).add(at)
    for at in range(len(text) - 7):
        if b"\xff" not in text[at : at + 8]:
            expected.setdefault(text[at : at + 8], set()).add(at)
    assert sorted(map(sorted, (g for g in groups.values() if len(g) > 1))) == sorted(
        map(sorted, (g for g in expected.values() if len(g) > 1))
    )


def test_language_model_learns_letter_habits():
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(40)) for letters in ("abcde", "cdefg") * 40]
    model = language_id.LanguageModel.train(texts[:60], ["x", "y"] * 30, steps=60)
    p = model.predict([*texts[60:], ""])
    assert [model.languages[k] for k in p[:-1].argmax(axis=1)] == ["x", "y"] * 10
    assert np.allclose(p[:-1].sum(axis=1), 1) and not p[-1].any()
