"""Named jobs, for the command line and for tests: name -> function(spark, root)."""

from __future__ import annotations

from inspect import isfunction, signature

from clickweave.plans import behavior, dimension, events, graphs, metrics, reports, sketches, stored, streams, tables, topic


def _jobs(module) -> dict:
    """The module's public functions that need nothing but a session and a table folder."""
    own = {name: f for name, f in vars(module).items() if isfunction(f) and f.__module__ == module.__name__ and name[0] != "_"}
    return {name: f for name, f in own.items() if [*signature(f).parameters][:2] == ["spark", "root"] and str(signature(f).return_annotation) == "DataFrame"}


JOBS = {}
for _module in (events, reports, behavior, dimension, metrics, tables, stored, streams, topic, sketches, graphs):
    JOBS |= _jobs(_module)
