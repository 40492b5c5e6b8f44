"""Tailing tables, writing streams to tables, and incrementally updating derived results."""
