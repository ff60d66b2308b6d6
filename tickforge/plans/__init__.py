"""Model plans (silver, gold, nightly chain) and the runnable jobs built from them."""
