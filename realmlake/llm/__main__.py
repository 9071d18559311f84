"""Run a corpus job from the command line: ``python -m realmlake.llm JOB TABLES [options]``."""

from realmlake.cli import main
from realmlake.llm import jobs
from realmlake.registry import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
