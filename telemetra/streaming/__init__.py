"""Structured Streaming jobs: resumable ingest of the logs into stores, raw archiving, running
reject counts and a bounded-lateness point merge."""
