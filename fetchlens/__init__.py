"""Spark analytics for the status events of automated vendor fetches.

A browser agent fetches documents from vendor sites on behalf of users and
reports status events while it works.  This package turns those raw events
into the figures a fetch-performance dashboard shows:

* one final status per fetch attempt (``operators.threads``),
* daily outcome rates per account, vendor, day and initiator
  (``operators.outcomes``),
* login sessions rebuilt from login prompts, with their length and use
  (``operators.sessions``),
* account segments from ordered rules (``functions.segments``),
* compact JSON records and run summaries (``operators.compact``,
  ``sources.json_lines``),
* batch, incremental and streaming jobs that wire them together
  (``plans``, ``streaming``).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own column expressions, so Catalyst plans the whole job.
"""
