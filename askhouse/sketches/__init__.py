"""Approximate aggregations that use small, mergeable sketches to avoid large shuffles."""
