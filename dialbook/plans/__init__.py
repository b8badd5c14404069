"""The contact list and the lazy query plans used to build it."""
