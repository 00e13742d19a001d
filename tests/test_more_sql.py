"""Further jobs against their reference SQL."""

import pytest
from tests.oracle import compare


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_sample_dead_letters_match_reference_sql(spark, folder):
    from halyard.plans import telemetry
    from tests.conftest import data_root

    root = f"{data_root()}/{folder}"
    compare(telemetry.sample_dead_letters(spark, root), root, "sample_dead_letters")


def test_accepted_and_refused_samples_cover_every_delivery(spark, sf_odd):
    from halyard.plans import telemetry
    from halyard.sources.tables import Estate

    est = Estate(spark, sf_odd)
    delivered = est.host_samples.count()
    refused = telemetry.sample_dead_letters(spark, sf_odd).count()
    accepted = telemetry.classify_samples(est.host_samples, est.dc_servers).filter("reason IS NULL").count()
    assert refused + accepted == delivered
