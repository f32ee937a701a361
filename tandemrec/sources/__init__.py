"""Readers and writers at the edges of the jobs."""

from tandemrec.sources.schemas import SCHEMAS
from tandemrec.sources.tables import read_table
