"""The domain relevance job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_csv

from trailmart.operators.audiences import CAR_OWNERS, members
from trailmart.operators.relevance import RANKING_SIZE, domain_relevance
from trailmart.operators.weblogs import log_lines, log_visits
from trailmart.sources import connectors
from trailmart.sources.connectors import Endpoint
from trailmart.sources.files import read_audience, read_web_logs, write_report


def write_domain_ranking(
    spark: SparkSession,
    logs_path: str,
    audience_path: str,
    output_path: str,
    size: int = RANKING_SIZE,
    audience: str = CAR_OWNERS,
    drop_empty: bool = False,
) -> DataFrame:
    """Write the domains most relevant to an audience to one tab-separated file, in rank order.

    Lines with an unparsable URL are ranked under the empty domain unless ``drop_empty`` is set.
    Returns the rows written.
    """
    audience_members = members(read_audience(spark, audience_path, audience), audience)
    logs = read_web_logs(spark, logs_path)
    ranking = domain_relevance(
        log_visits(logs) if drop_empty else log_lines(logs), audience_members, size
    )
    endpoint = Endpoint("tsv", output_path, "domain string, relevance double")
    line = to_csv(struct("domain", "relevance"), endpoint.resolved_options())
    write_report(ranking, line, output_path)
    return connectors.read(spark, endpoint)
