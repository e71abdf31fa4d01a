"""The live job: rating streams into the keyed rollup table and the alert topic."""
