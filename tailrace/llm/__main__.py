"""Run one of the corpus jobs: `python -m tailrace.llm <job> <data folder>`."""

from tailrace.__main__ import main
from tailrace.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
