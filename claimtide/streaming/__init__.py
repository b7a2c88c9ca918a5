"""Tables updated incrementally by Structured Streaming as source files arrive.

Billing rows can arrive weeks late and must still be processed, so these streams use no watermarks.
"""
