"""Site profiles: the parameters that make one hospital's conversion differ from another's.

The builders are written once; a profile only chooses values (cohort, cutoff, postcode, the
drug-end offset, the code-mapping mode).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Profile:
    """Conversion parameters of one site.

    ``cohort_prefix``: diagnosis code prefix that selects the cohort; empty keeps every patient.
    ``cohort_kind``: kind of diagnosis (``DIAGFG``) that counts for the cohort.
    ``records_ruled_out``: diagnoses say whether they were ruled out, and those that were don't count.
    ``cutoff``: events after this time (``yyyy-MM-dd HH:mm:ss``) are not converted.
    ``site_postcode``: postcode prefix of the hospital, for its location.
    ``drug_end_offset``: days added to start + supply days to get the drug end date.
    ``code_mode``: how dated code maps treat unknown and uncovered codes.
    ``visit_link``: events find their visit by ``natural`` key (patient, class, start and
    department) or by a composite ``key`` that both sides carry.
    ``stay_mode``: an event outside all stays of its visit is ``keep``-ed or ``drop``-ped; visits
    without stays keep their events either way.
    """

    site: str = "warehouse"
    cohort_prefix: str = "A9380"
    cohort_kind: str = "M"
    records_ruled_out: bool = True
    cutoff: str = "2023-12-31 00:00:00"
    site_postcode: str = "549"
    drug_end_offset: int = -1
    code_mode: str = "keep_unknown"
    kcd_delimiter: str = "-"
    exam_placeholder: str = "L9999"
    visit_link: str = "natural"
    stay_mode: str = "keep"

    @property
    def cohort(self) -> str:
        return self.cohort_prefix or "all"

    def cutoff_ts(self) -> Column:
        return F.lit(self.cutoff).cast("timestamp_ntz")

    def with_cohort(self, prefix: str) -> Profile:
        return replace(self, cohort_prefix=prefix)


WAREHOUSE = Profile()
# A hospital with numbered visits and separate laboratory tables, known by its code.
NORMALIZED = Profile(site="031", visit_link="key", stay_mode="drop")
