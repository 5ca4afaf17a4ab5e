"""Statistical and machine learning models. All are deterministic and use no random numbers."""
