"""Listening queues and reports on sheet contents."""
