"""The mart's models, reports, checks and analyses, as DataFrame functions."""
