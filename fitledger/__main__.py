from fitledger.cli import main

raise SystemExit(main())
