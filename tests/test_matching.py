import math
import random
from collections import Counter
from dataclasses import replace

import pytest

from tests.support import assert_same_rows, physical_plan, collect_sorted_rows
from wardlake.matching import similarity, specs, tfidf
from wardlake.matching.matcher import Matcher
from wardlake.session import session_settings
from wardlake.sources.folders import materialize
from wardlake.sources.tables import create_literal_table

DIAGNOSIS_COLUMNS = (
    "row_id bigint, codigo_cie10 string, descripcion string, grupo_cie10 string"
)
DIAGNOSES = [
    (
        1,
        "A09X",
        "Diarrea y gastroenteritis de presunto origen infeccioso",
        "Enfermedades infecciosas intestinales",
    ),
    (2, "J18.9", "Neumonía no especificada", "Influenza y neumonía"),
    (3, "E11.9", "Diabetes mellitus tipo 2 sin complicaciones", "Diabetes mellitus"),
    (4, "O80", "Parto único espontáneo presentación cefálica", "Parto"),
    (5, "U07.1", "COVID-19 virus identificado", "Códigos de uso especial"),
]

FACILITY_COLUMNS = (
    "row_id bigint, clues_id string, nombre_unidad string, institucion string, entidad_id string, "
    "tipologia string"
)
# The sample rows in this module are adapted from FIXTURES.md; the keys and place names are synthetic.
FACILITIES = [
    (1, "AAGEN000154", "HOSPITAL GENERAL DE PENON", "SSA", "09", "Hospital General"),
    (
        2,
        "BBCLI000512",
        "CENTRO DE SALUD SANTA FE",
        "IMSS-BIENESTAR",
        "15",
        "Unidad de Primer Contacto",
    ),
    (3, "CCREG000033", "HOSPITAL REGIONAL DE LOMAS", "SSA", "14", "Hospital Regional"),
]

MATCH_RESULT_COLUMNS = (
    "row_id",
    "clave_match",
    "puntaje_similitud",
    "estatus",
    "capitulo_grupo",
)

TEXT_MATCH_SPEC = specs.MatchSpec(
    lambda df: df.selectExpr(
        "*", "text AS document", "hex(row_id) AS exact_key", "'' AS match_group"
    ),
    key_column="row_id",
    label_column="text",
)


def test_matches_diagnoses_using_saved_index(spark, tmp_path, monkeypatch):
    Matcher(specs.DIAGNOSIS_SPEC).fit(
        create_literal_table(spark, DIAGNOSES, DIAGNOSIS_COLUMNS), folder=str(tmp_path)
    )
    reported = [
        (1, "a09.x", DIAGNOSES[0][2].upper(), None),
        (2, "J18.9", "Neumonia sin especificacion", "Influenza y neumonia"),
        (3, "O80", "Diarrea gastroenteritis infecciosa", "Enfermedades infecciosas"),
        (4, "E10", "Diabetes mellitus tipo 1 sin complicaciones", "Diabetes mellitus"),
        (5, "Z99", *DIAGNOSES[3][2:]),
        (6, None, None, None),
    ]
    # A saved index includes its vectors and postings, so searching it must not recompute them.
    monkeypatch.delattr(similarity, "as_vectors")
    monkeypatch.delattr(similarity, "rank_postings")
    matcher = Matcher.load(spark, str(tmp_path), specs.DIAGNOSIS_SPEC)
    assert collect_sorted_rows(
        matcher.match(create_literal_table(spark, reported, DIAGNOSIS_COLUMNS)),
        *MATCH_RESULT_COLUMNS,
    ) == [
        (1, "A09X", 100.0, "Exacto", "I"),
        (2, "J18.9", 68.38, "Encontrado", "X"),
        (3, "A09X", 20.03, "No Encontrado", "I"),
        (4, "E11.9", 80.0, "Encontrado", "IV"),
        (5, "O80", 60.0, "Encontrado", "XV"),
        (6, "", 0.0, "No Encontrado", ""),
    ]


def test_matches_facilities_with_and_without_near_misses(spark):
    matcher = Matcher(specs.FACILITY_SPEC).fit(
        create_literal_table(spark, FACILITIES, FACILITY_COLUMNS)
    )
    reported = [
        (1, " aagen000154", "HG Peñón", None, "9", None),
        (2, "X", "HG de Peñón", "Otra", "15", "Hospital General"),
        (3, "X", "HG de Peñón", None, "15", "Hospital General"),
        (4, "NUEVO999", "HOSPITAL GENERAL SANTA FE", "SSA", "15", "Hospital General"),
    ]
    matches = [
        (1, "AAGEN000154", 100.0, "Exacto", "ssa_09"),
        (2, "AAGEN000154", 65.0, "Encontrado", "ssa_09"),
        (3, "AAGEN000154", 82.5, "Encontrado", "ssa_09"),
    ]
    input_df = create_literal_table(spark, reported, FACILITY_COLUMNS)
    near_miss = (4, "AAGEN000154", 47.53, "No Encontrado", "ssa_09")
    no_match = (4, "", 0.0, "No Encontrado", "")
    assert collect_sorted_rows(matcher.match(input_df), *MATCH_RESULT_COLUMNS) == [
        *matches,
        near_miss,
    ]
    assert collect_sorted_rows(
        matcher.match(input_df, near_misses=False), *MATCH_RESULT_COLUMNS
    ) == [*matches, no_match]


@pytest.mark.parametrize("method", ["match", "candidates", "transform"])
def test_unfitted_matcher_raises(spark, method):
    with pytest.raises(RuntimeError, match="Fit"):
        getattr(Matcher(specs.DIAGNOSIS_SPEC), method)(
            create_literal_table(spark, DIAGNOSES, DIAGNOSIS_COLUMNS)
        )


@pytest.mark.parametrize(
    "change", [{"candidates": 0}, {"term_lengths": (2, 1)}, {"group_penalty": -1}]
)
def test_match_spec_rejects_invalid_parameters(change):
    with pytest.raises(ValueError):
        replace(specs.DIAGNOSIS_SPEC, **change)


def make_zipf_texts(rng, count):
    """Generate texts with Zipf-distributed words and many similarity ties; about a third are identical."""
    words = [f"w{n}x" for n in range(150)]
    weights = [1 / (n + 1) for n in range(150)]
    lengths = rng.choices([0, 1, 2, 3, 5, 8, 300], [1, 8, 20, 20, 20, 10, 1], k=count)
    texts = [" ".join(rng.choices(words, weights, k=length)) for length in lengths]
    return [
        rng.choice([text, f"{text} only{rng.random()}".replace(".", ""), "w0x w1x"])
        for text in texts
    ]


def pairwise_cosine_similarities(inputs, master, ngram_range):
    def count_ngrams(text):
        words = text.split()
        lengths = range(ngram_range[0], ngram_range[1] + 1)
        return Counter(
            tuple(words[i : i + n]) for n in lengths for i in range(len(words) - n + 1)
        )

    doc_freq = Counter(term for text in master for term in count_ngrams(text))

    def to_tfidf_vector(text):
        term_freq = {
            term: count
            for term, count in count_ngrams(text).items()
            if term in doc_freq
        }
        weights = {
            t: n * (math.log((1 + len(master)) / (1 + doc_freq[t])) + 1)
            for t, n in term_freq.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    vectors = [to_tfidf_vector(text) for text in master]
    return [
        [
            round(sum(query[t] * doc[t] for t in query.keys() & doc.keys()), 9)
            for doc in vectors
        ]
        for query in map(to_tfidf_vector, inputs)
    ]


@pytest.mark.parametrize(
    ("k", "term_lengths", "shuffled"),
    [(5, (1, 2), False), (1, (1, 1), True), (3, (2, 3), False)],
)
def test_pruned_search_matches_brute_force(spark, request, k, term_lengths, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    rng = random.Random(k)
    master = make_zipf_texts(rng, 900)
    inputs = make_zipf_texts(rng, 250)
    cosines = pairwise_cosine_similarities(inputs, master, term_lengths)
    spec = replace(TEXT_MATCH_SPEC, candidates=k, term_lengths=term_lengths)
    matcher = Matcher(spec).fit(
        create_literal_table(spark, enumerate(master), "row_id bigint, text string")
    )
    input_df = create_literal_table(
        spark, enumerate(inputs), "row_id bigint, text string"
    )

    expected_top_k = [
        (i, rank, j, cosine)
        for i, row in enumerate(cosines)
        for rank, (j, cosine) in enumerate(
            sorted(enumerate(row), key=lambda pair: -pair[1])[:k], 1
        )
        if cosine > 0
    ]
    candidates = matcher.candidates(input_df).select(
        "row_id", "candidate_rank", "master_id", "cosine"
    )
    assert_same_rows(candidates.collect(), expected_top_k)
    expected_pairs = [
        (i, j, c)
        for i, row in enumerate(cosines)
        for j, c in enumerate(row)
        if c >= 0.5
    ]
    assert_same_rows(matcher.similar_pairs(input_df, 0.5).collect(), expected_pairs)


def test_postings_for_term_in_every_document_are_pruned_to_top_k(spark):
    columns = "0 AS scope", "id AS doc_id", "concat('site', id, ' general') AS document"
    master_df = spark.range(2000).selectExpr(*columns)
    master_df = materialize(master_df, "master")
    weights = materialize(
        tfidf.compute_term_weights(
            master_df, tfidf.fit_vocabulary(master_df, (1, 1)), (1, 1)
        ),
        "weights",
    )
    postings = materialize(similarity.rank_postings(weights, 5), "postings")
    assert collect_sorted_rows(postings.filter("term = 'general'"), "doc_id") == [
        (n,) for n in range(5)
    ]

    neighbors = similarity.find_nearest_neighbors(
        weights, similarity.as_vectors(weights), postings, 5
    )
    assert collect_sorted_rows(neighbors.filter("doc_id = 1999"), "master_doc_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (1999,),
    ]
    assert "Cartesian" not in physical_plan(
        neighbors
    ) and "NestedLoop" not in physical_plan(neighbors)


@pytest.fixture
def common_words(spark, monkeypatch):
    """Return a fitted matcher, its inputs, the expected cosine similarities and a log of shuffled pair counts.

    Each document consists of four high-frequency terms.
    """
    rng = random.Random(0)
    words = [f"w{n}x" for n in range(25)]
    master, inputs = (
        [" ".join(rng.sample(words, 4)) for _ in range(count)] for count in (1500, 50)
    )
    pair_counts = []
    original_cosines = similarity._cosines

    def cosines_spy(pairs, *tables):
        pair_counts.append(pairs.count())
        return original_cosines(pairs, *tables)

    monkeypatch.setattr(similarity, "_cosines", cosines_spy)
    master_df, input_df = (
        create_literal_table(spark, enumerate(texts), "row_id bigint, text string")
        for texts in (master, inputs)
    )
    matcher = Matcher(replace(TEXT_MATCH_SPEC, candidates=2, term_lengths=(1, 1))).fit(
        master_df
    )
    return (
        matcher,
        input_df.selectExpr("row_id + 5000 AS row_id", "text"),
        pairwise_cosine_similarities(inputs, master, (1, 1)),
        pair_counts,
    )


def test_candidates_shuffles_at_most_k_pairs_per_term(common_words):
    matcher, input_df, cosines, pair_counts = common_words
    expected = [
        (5000 + i, cosine)
        for i, row in enumerate(cosines)
        for cosine in sorted(row)[-2:]
    ]
    assert_same_rows(
        matcher.candidates(input_df).select("row_id", "cosine").collect(), expected
    )
    assert sum(pair_counts) <= 50 * 4 * 2


def test_match_shuffles_at_most_k_pairs_per_term(common_words):
    matcher, input_df, cosines, pair_counts = common_words
    expected = [(5000 + i, row.index(max(row))) for i, row in enumerate(cosines)]
    assert (
        collect_sorted_rows(matcher.match(input_df), "row_id", "master_id") == expected
    )
    assert sum(pair_counts) <= 50 * 4 * 2


def shuffled_bytes(plan):
    """Return the total uncompressed bytes shuffled by the Exchange nodes of an executed plan."""
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(
        shuffled_bytes(plan.children().apply(n)) for n in range(plan.children().size())
    )


def test_pair_shuffle_excludes_weights_for_terms_not_in_query(spark, no_broadcast):
    weights = spark.range(10 * 400).selectExpr(
        "0 AS scope",
        "id div 400 AS doc_id",
        "concat('w', id % 400) AS term",
        "0.05D AS weight",
    )
    queries = spark.range(200).selectExpr(
        "0 AS scope", "id AS doc_id", "concat('w', id) AS term", "1D AS weight"
    )
    pairs = spark.range(2000).selectExpr(
        "0 AS scope", "id div 10 AS doc_id", "id % 10 AS master_doc_id"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        cosines = similarity._cosines(pairs, queries, similarity.as_vectors(weights))
        assert collect_sorted_rows(cosines) == [
            (0, n // 10, n % 10, 0.05) for n in range(2000)
        ]
    # Shuffling the full vector would cost 6,400 bytes per pair.
    assert (
        0 < shuffled_bytes(cosines._jdf.queryExecution().executedPlan()) < 2000 * 1600
    )
