"""End-to-end jobs: each reads the input tables of a data folder and returns
its result as a DataFrame. Jobs that store state write under the session's
work folder (see ``txguard.sources.workspace``)."""
