"""The warehouse's daily cycle, run from staged feeds, from delivered archives or against an external database."""
