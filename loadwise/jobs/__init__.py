"""Runnable jobs: each reads the landed tables from a folder and returns one result frame.

Every job has the signature ``job(spark, folder, ...)``. Jobs that the daily
schedule publishes write their marts below the session's shared folder (see
:mod:`loadwise.session`) and return the table as read back. Report dates
default to the run of the newest batch, :data:`AS_OF`.
"""

from datetime import date

# Reporting date of the job definitions: the Tokyo date of the newest fetch run.
# The newest report week, the compared weeks and the trailing windows follow from it.
AS_OF = date(2026, 3, 1)
