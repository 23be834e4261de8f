"""loadwise: wearable activity and training-load analytics on Spark.

Raw JSON feeds of exercise sessions, step intervals and active-zone minutes are
landed idempotently, deduplicated and typed, then rolled up into daily, weekly
and monthly marts, a gap-filled acute:chronic workload ratio and training
streaks, with reports, audits, quality scores, column profiles and table diffs
on top. Every operator is a DataFrame function keyed by subject, so the same
code serves one person or a whole population.
"""

SUBJECT = ("subject_id",)
