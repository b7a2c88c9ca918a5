"""Cash collections: postings, payer performance and payment allocation."""
