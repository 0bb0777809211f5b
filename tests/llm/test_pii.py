"""Test detection and masking of identifiers and quasi-identifiers. All names, addresses and numbers are synthetic."""

import math
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daymark.llm import pii, sieve
from daymark.llm.identifiers import find_identifiers
from daymark.llm.reports import personal_data_spans
from daymark.operators import joins
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import assert_rows, collect_dicts, collect_tuples

EMAIL_ADDRESS = "q.vex@mail.example.com"


def _is_luhn_valid(digits):
    doubled = [
        int(digit) * (1 + position % 2) for position, digit in enumerate(digits[::-1])
    ]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def _reference_identifiers(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 14 <= len(digits) <= 19 and _is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 10 <= len(digits) <= 15,
        ),
    }
    matches = [
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return [(kind, start, end) for start, _order, kind, end in sorted(matches)]


_FRAGMENTS = [
    *"a@.-_+ (0é",
    "1.",
    "255.",
    "256",
    "b@c.d",
    "4111",
    "4111 1111 1111 1111",
    "+1 202 555 0100",
    "0000000",
]


@given(st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=1_000, deadline=None, database=None)
def test_identifiers_match_regex_reference(text):
    assert find_identifiers(text) == _reference_identifiers(text)


def test_scans_long_character_runs_in_linear_time():
    text = "a" * 500_000 + " @ " + "7" * 500_000 + " 1.2.3." + "0" * 5_000
    assert [span.kind for span in find_identifiers(text)] == ["ip"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where Zorvath always co-occurs with the email, Quillon nearly always, and Market is common."""
    rows = [
        (doc_id, prose(doc_id, 40) + (" Market." if doc_id % 5 == 0 else ""))
        for doc_id in range(100, 289)
    ]
    rows += [
        (
            doc_id,
            f"{prose(doc_id, 60)} Zorvath of Quillon Market: {EMAIL_ADDRESS} {prose(doc_id + 20, 60)}",
        )
        for doc_id in range(10)
    ]
    return documents(spark, [*rows, (10, "News from Quillon Market.")])


def _reference_disclosure_score(joint_count, entity_count, term_count, total_count):
    """Return PMI over the entity's information content, with a 0.5 term pseudocount independent of the entity."""
    entity_probability = entity_count / total_count
    mutual_information = math.log(
        (joint_count + 0.5 * entity_probability)
        / (term_count + 0.5)
        / entity_probability
    )
    return mutual_information / -math.log(entity_probability)


def _reference_spans(texts):
    """Yield the expected PII spans of each text by scoring every entity-term pair."""
    families_by_key, parsed = defaultdict(set), []
    for text in texts:
        identifiers = _reference_identifiers(text)
        covered_offsets = {
            offset for _kind, start, end in identifiers for offset in range(start, end)
        }
        terms = [
            match
            for match in re.finditer(r"[^\W_]+", text)
            if match.start() not in covered_offsets
        ]
        entities = {(kind, text[start:end].lower()) for kind, start, end in identifiers}
        parsed.append((identifiers, entities, terms))
        for key in (*entities, *(match[0].lower() for match in terms)):
            families_by_key[key].add(pii.family_of(text))
    total_count = len(set(map(pii.family_of, texts)))

    def discloses_entity(term, entity, entity_in_text):
        joint_count = len(families_by_key[term] & families_by_key[entity])
        counts = (
            joint_count,
            len(families_by_key[entity]),
            len(families_by_key[term]),
            total_count,
        )
        return (entity_in_text or joint_count >= 3) and _reference_disclosure_score(
            *counts
        ) >= 0.9

    all_entities = set().union(*(entities for _identifiers, entities, _terms in parsed))
    for identifiers, entities, terms in parsed:
        quasi_identifiers = [
            term
            for term in terms
            if any(
                discloses_entity(term[0].lower(), entity, entity in entities)
                for entity in all_entities
            )
        ]
        yield sorted(
            [*identifiers, *(("term", *term.span()) for term in quasi_identifiers)],
            key=lambda span: span[1],
        )


def test_spans_match_reference_and_cover_injected_names(spark):
    names = [f"Zor{vowel}{consonant}th" for vowel in "aeiou" for consonant in "klmn"]
    contacts = [f"{name} p{i}@mail.example.com" for i, name in enumerate(names)]
    texts = [prose(seed, 30) for seed in range(2_000)] + [
        f"Ask {names[4]}.",
        f"Ask {names[0]}.",
    ]
    texts += [
        f"{prose(100 * n + k, 30)} {contact}"
        for n, contact in enumerate(contacts, 30)
        for k in range(1 + n % 5)
    ]
    texts += [
        ", ".join(contacts[:12]),
        ", ".join(contacts[8:]) + " or 10.0.0.1 10.0.0.2",
        *texts[-3:] * 2,
    ]
    rows = collect_dicts(
        pii.find_personal_data(documents(spark, enumerate(texts))).orderBy("doc_id")
    )
    spans = [[tuple(span.values()) for span in row["spans"]] for row in rows]
    assert spans == list(_reference_spans(texts))
    masked = [
        text[start:end]
        for text, doc_spans in zip(texts, spans)
        for kind, start, end in doc_spans
        if kind == "term"
    ]
    assert sum(term in names for term in masked) >= 0.95 * sum(
        text.count("Zor") for text in texts
    )
    assert not any(spans[:2_000])


def test_contact_list_produces_one_cooccurrence_pair_per_term(spark):
    contacts = " ".join(f"Name{i} p{i}@mail.example.com" for i in range(4_000))
    docs = documents(spark, enumerate([contacts, *(f"Note {i}" for i in range(499))]))
    assert pii._build_cooccurrence_data(docs).together.count() == 4_000
    assert_rows(
        pii.sanitise(docs).filter("doc_id = 0").select("text"),
        [(" ".join(["[NAME] [EMAIL]"] * 4_000),)],
    )


def test_shared_passage_does_not_make_texts_near_duplicates():
    assert (
        len(
            {
                pii.family_of(f"{prose(seed, 80)} {prose(0, 20)}")
                for seed in range(1, 500)
            }
        )
        >= 495
    )


def test_disclosure_is_mutual_information_over_information_content(corpus):
    scores = dict(collect_tuples(pii.compute_term_disclosures(corpus)))
    for term, doc_count in {"zorvath": 10, "quillon": 11, "market": 49}.items():
        assert scores[term] == pytest.approx(
            _reference_disclosure_score(10, 10, doc_count, 200)
        )


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 1])
def test_generalises_quasi_identifiers_across_corpus(
    corpus, monkeypatch, broadcast_rows
):
    for module in (pii, sieve):
        monkeypatch.setattr(module, "BROADCAST_ROWS", broadcast_rows)
    original, sanitised = (
        dict(collect_tuples(df, "doc_id", "text"))
        for df in (corpus, pii.sanitise(corpus))
    )
    # One generated word is also a quasi-identifier: it occurs in only two texts, and both contain the email address.
    assert {
        doc_id
        for doc_id, text in original.items()
        if re.search(r"\bdeanna\b", text.lower())
    } == {0, 5}
    assert (
        sanitised[0]
        == f"{prose(0, 60).replace('deanna', '[TERM]')} [NAME] of [NAME] Market: [EMAIL] {prose(20, 60)}"
    )
    assert sanitised[10] == "News from [NAME] Market."
    assert all(
        sanitised[doc_id] == text for doc_id, text in original.items() if doc_id > 10
    )


def test_suppresses_term_with_near_total_disclosure(spark):
    texts = [f"{i} Zorvath {EMAIL_ADDRESS}" for i in range(30)]
    sanitised = _sanitise_with_corpus(
        spark, texts, [f"{i % 30} and {i}" for i in range(300)]
    )
    assert sanitised == [f"{i}  [EMAIL]" for i in range(30)]


def test_near_duplicates_do_not_increase_support(spark):
    page = f"{prose(1, 300)} Zorvath {EMAIL_ADDRESS} {prose(2, 300)}"
    rows = [(doc_id, f"{page} Edit {doc_id}.") for doc_id in range(20)] + [
        (doc_id, prose(doc_id)) for doc_id in range(20, 60)
    ]
    assert pii.compute_term_disclosures(documents(spark, rows)).isEmpty()


def test_duplicates_without_entity_do_not_affect_disclosure(spark, corpus):
    docs = corpus.union(
        documents(
            spark, [(doc_id, "News from Quillon Market.") for doc_id in (11, 12, 13)]
        )
    )
    before, after = (
        dict(collect_tuples(pii.compute_term_disclosures(df))) for df in (corpus, docs)
    )
    assert after == pytest.approx(before)
    assert_rows(
        pii.sanitise(docs).filter("doc_id = 13").select("text"),
        [("News from [NAME] Market.",)],
    )


def test_counts_near_duplicates_once_and_distinct_short_texts_separately(spark, corpus):
    near_duplicates = [f"{prose(50, 600)} Zorvath. Edit {i}." for i in range(5)]
    docs = corpus.union(
        documents(spark, enumerate([*near_duplicates, "Zorvath", "Dear Zorvath"], 11))
    )
    scores = dict(collect_tuples(pii.compute_term_disclosures(docs)))
    assert scores["zorvath"] == pytest.approx(
        _reference_disclosure_score(10, 10, 13, 203)
    )


def _sanitise_with_corpus(spark, texts, background_texts):
    sanitised = dict(
        collect_tuples(
            pii.sanitise(documents(spark, enumerate([*texts, *background_texts]))),
            "doc_id",
            "text",
        )
    )
    assert [
        sanitised[len(texts) + n] for n in range(len(background_texts))
    ] == background_texts
    return [sanitised[n] for n in range(len(texts))]


def test_masks_name_on_first_occurrence_regardless_of_distance_to_identifier(spark):
    filler = "and so on " * 50
    texts = [
        f"Zorvath {filler}{EMAIL_ADDRESS}",
        "Quillon and 10.0.0.1",
        "10.0.0.1 so Quillon",
    ]
    sanitised = _sanitise_with_corpus(
        spark, texts, [f"And {i} so {i} on" for i in range(200)]
    )
    assert sanitised == [f"[NAME] {filler}[EMAIL]", "[NAME] and [IP]", "[IP] so [NAME]"]


def test_masks_low_support_term_only_in_texts_containing_entity(spark):
    texts = [f"Ask Zorvath at {EMAIL_ADDRESS}", "Ask Zorvath at noon"]
    sanitised = _sanitise_with_corpus(
        spark, texts, [f"Ask {i} at noon" for i in range(12_000)]
    )
    assert sanitised == ["Ask [NAME] at [EMAIL]", "Ask Zorvath at noon"]


def test_masks_name_in_passage_shared_by_unrelated_texts(spark):
    passage = f"{'and so on ' * 12}Zorvath {EMAIL_ADDRESS} {'and so on ' * 12}"
    texts = [f"{prose(seed)} {passage}" for seed in range(20)]
    sanitised = _sanitise_with_corpus(
        spark, texts, [f"{prose(seed)} and so on" for seed in range(20, 200)]
    )
    assert not any("Zorvath" in text for text in sanitised)


def test_single_occurrence_has_smoothed_score(spark, corpus):
    docs = corpus.union(documents(spark, [(11, "Brivane at 10.0.0.1")]))
    [(score,)] = collect_tuples(
        pii.compute_pair_disclosures(docs).filter("term = 'brivane'"), "disclosure"
    )
    assert score == pytest.approx(math.log((1 + 0.5 / 201) / 1.5 * 201) / math.log(201))


def test_masks_overlapping_identifiers_as_one_span(spark):
    docs = documents(
        spark,
        [
            (
                1,
                "🙂 10.0.0.1@example.com or 4111-1111-1111-1111, not 4111-1111-1111-1112",
            )
        ],
    )
    assert_rows(
        pii.sanitise(docs).select("text"),
        [("🙂 [EMAIL] or [CARD], not 4111-1111-1111-1112",)],
    )


def test_report_lists_identifier_and_quasi_identifier_spans(spark, corpus, output):
    extra_docs = documents(spark, [(11, "🙂 10.0.0.1@example.com, +1 (202) 555-0100")])
    corpus.union(extra_docs).write.parquet(f"{output}/documents.parquet")
    identifier_spans = "email:2:22,ip:2:10,phone:24:41"
    expected = [
        (10, 0, 0, 0, 0, sha256().hexdigest(), "term:10:17"),
        (
            11,
            1,
            1,
            0,
            1,
            sha256(identifier_spans.encode()).hexdigest(),
            identifier_spans,
        ),
    ]
    assert_rows(
        personal_data_spans(spark, output).filter("doc_id in (10, 11)"), expected
    )


def test_edge_case_rows_without_pii_are_unchanged(odd_docs):
    sanitised = pii.sanitise(odd_docs)
    assert sanitised.columns == odd_docs.columns
    assert_rows(
        sanitised.select("doc_id", "text", "_personal"),
        [(*row, "extra") for row in make_edge_case_rows()],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert pii.find_personal_data(no_docs).isEmpty()
