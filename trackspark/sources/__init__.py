"""Readers and writers: the table folder, the raw archive, the window store and the model store."""
