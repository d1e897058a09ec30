"""Write-audit-publish for full-refresh marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airstrata.quality import checks
from airstrata.quality.checks import Check
from airstrata.quality.gate import PASS, Audit, AuditLog, Run
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.marts import Mart
from airstrata.storage.scratch import materialize
from airstrata.storage.tables import TableSpec


def audit_and_publish(
    lake: Lakehouse,
    spec: TableSpec,
    primary_key: Sequence[str],
    df: DataFrame,
    run: Run,
    extra_checks: Sequence[Check] = (),
) -> Audit:
    """Publish ``df`` to the mart if it passes the schema, primary key and extra checks."""
    df = materialize(df, spec.name)
    data_checks = [
        *map(checks.not_null, primary_key),
        checks.unique(primary_key),
        *extra_checks,
    ]
    results = checks.check_schema(df, spec.schema).union(
        checks.run_checks(df, data_checks)
    )
    audit = AuditLog(lake, spec.name).decide(run, results)
    if audit.verdict == PASS:
        Mart(lake, spec).overwrite(df)
    return audit
