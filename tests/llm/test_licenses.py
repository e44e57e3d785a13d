"""Tests for license detection. The notices are synthetic and use phrasings absent from the training data."""

import pytest

from tests.llm.corpora import make_documents, prose, with_conflicting_columns
from tests.support import physical_plan, collect_sorted_rows
from wardlake.llm.licenses import fit_licenses

UNSEEN_NOTICES = {
    "We publish all of it under an MIT licence, enjoy!": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "Covered by the GNU General Public License as ever.": "GPL",
    "The library falls under the GNU Lesser General Public License.": "LGPL",
    "Server code: GNU Affero General Public License": "AGPL",
    "Photo: CC BY-SA 3.0": "CC-BY-SA",
    "Figures are shared as CC BY 4.0": "CC-BY",
    "LICENSED | UNDER | CC | BY-NC-SA | 4.0": "CC-BY-NC",
    "Subject to the Mozilla Public License, v. 2.0": "MPL",
    "© 2024 Example Press. Tous droits réservés.": "Proprietary",
    f"{prose(0, 80)} All rights reserved. {prose(1, 80)}": "Proprietary",
    "Released under the Frobnitz License.": None,
    "This work is licensed under the Frobnitz Public License, version 3.": None,
    "My fishing license has expired.": None,
    "Sie fährt mit dem Rad.": None,
    "Apache helicopters flew over the general area.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    corpus = [prose(i, 30) + " of the work" for i in range(30)] + [
        "Released under the MIT License."
    ] * 30
    return fit_licenses(
        with_conflicting_columns(make_documents(spark, [*corpus, None, (None, "")]))
    )


def test_classifies_unseen_notices_by_license_family(spark, model):
    scanned = model.scan(make_documents(spark, list(UNSEEN_NOTICES)))
    assert dict(collect_sorted_rows(scanned, "text", "licenses")) == {
        text: [family] if family else [] for text, family in UNSEEN_NOTICES.items()
    }
    assert "Python" not in physical_plan(scanned) and "Exchange" not in physical_plan(
        scanned
    )


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    (row,) = model.scan(
        make_documents(spark, ["first line\nvorbehalten Rechte alle"])
    ).collect()
    (notice,) = row.notices
    assert (notice.paragraph, notice.family, notice.overlap, notice.confirmed) == (
        1,
        "Proprietary",
        0,
        False,
    )
    assert 0.5 < notice.probability < 1 and (row.licenses, row.terms) == ([], "unknown")


def test_handles_edge_case_rows(spark, model):
    multi_license_text = (
        f"MIT License\n{prose(0, 100_000)}\nLicensed under CC BY-NC 4.0.\nMIT License"
    )
    rows = [(None, None), (1, ""), (2, multi_license_text), (2, multi_license_text)]
    scanned = model.scan(
        with_conflicting_columns(make_documents(spark, rows), "notices", "terms")
    )
    expected = [([], "unknown")] * 2 + [(["CC-BY-NC", "MIT"], "non-commercial")] * 2
    assert collect_sorted_rows(scanned, "licenses", "terms") == expected


def test_fits_model_on_empty_corpus(spark):
    empty_docs = make_documents(spark, [])
    model = fit_licenses(empty_docs)
    assert model.scan(empty_docs).isEmpty() and max(model.bias) == model.bias[-1]
