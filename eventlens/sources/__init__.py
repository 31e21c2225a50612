"""Readers for the seven shop logs, the quarantine of rejected rows and the message-topic codec."""
